WITH dims AS (
    SELECT sink_table, pk, map_from_entries(list(struct_pack(k := column_name, v := value))) AS m
    FROM layer_dim_cells_rows GROUP BY sink_table, pk
),
sku AS (SELECT pk AS sku_id, m['spu_id'] AS spu_id, m['tm_id'] AS tm_id, m['category3_id'] AS category3_id
        FROM dims WHERE sink_table = 'dim_sku_info'),
spu AS (SELECT pk, m['spu_name'] AS spu_name FROM dims WHERE sink_table = 'dim_spu_info'),
tm AS (SELECT pk, m['tm_name'] AS tm_name FROM dims WHERE sink_table = 'dim_base_trademark'),
c3 AS (SELECT pk, m['name'] AS name, m['category2_id'] AS parent FROM dims WHERE sink_table = 'dim_base_category3'),
c2 AS (SELECT pk, m['name'] AS name, m['category1_id'] AS parent FROM dims WHERE sink_table = 'dim_base_category2'),
c1 AS (SELECT pk, m['name'] AS name FROM dims WHERE sink_table = 'dim_base_category1')
SELECT s.sku_id, s.spu_id, spu.spu_name, s.tm_id, tm.tm_name, s.category3_id, c3.name AS category3_name,
    c3.parent AS category2_id, c2.name AS category2_name, c2.parent AS category1_id, c1.name AS category1_name
FROM sku s
LEFT JOIN spu ON spu.pk = s.spu_id
LEFT JOIN tm ON tm.pk = s.tm_id
LEFT JOIN c3 ON c3.pk = s.category3_id
LEFT JOIN c2 ON c2.pk = c3.parent
LEFT JOIN c1 ON c1.pk = c2.parent
