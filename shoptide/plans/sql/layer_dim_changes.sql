-- Every write to a dimension attribute; numbers are written without trailing fraction zeros.
WITH rules AS (
    SELECT CASE WHEN op = 'd' THEN before.source_table ELSE after.source_table END AS source_table,
        op, ts_ms, change_id, after AS img
    FROM table_rules
),
versions AS (
    SELECT source_table, op, img, ts_ms AS valid_from,
        lead(ts_ms) OVER (PARTITION BY source_table ORDER BY ts_ms, change_id) AS valid_to
    FROM rules
),
routed AS (
    SELECT c.*, v.img.sink_table AS sink_table,
        list_transform(string_split(v.img.sink_columns, ','), lambda x: trim(x)) AS cols,
        coalesce(v.img.sink_pk, 'id') AS sink_pk
    FROM changes c JOIN versions v
      ON v.source_table = c.table_name AND v.valid_from <= c.ts_s * 1000
     AND (v.valid_to IS NULL OR c.ts_s * 1000 < v.valid_to)
    WHERE v.op <> 'd' AND c.database = 'shop' AND c.type IN ('insert', 'update', 'bootstrap-insert')
),
cells AS (
    SELECT r.sink_table, json_extract_string(r.data, '$.' || r.sink_pk) AS pk, k AS column_name,
        CASE WHEN json_type(r.data, '$."' || k || '"') = 'DOUBLE'
             THEN rtrim(rtrim(CAST(CAST(json_extract(r.data, '$."' || k || '"') AS DECIMAL(38, 10)) AS VARCHAR), '0'), '.')
             ELSE json_extract_string(r.data, '$."' || k || '"') END AS value,
        r.ts_s, CASE WHEN r.source = 'snapshot' THEN 0 ELSE 1 END AS source_rank, r.msg_offset
    FROM routed r, unnest(json_keys(r.data)) AS t(k)
    WHERE list_contains(r.cols, k)
)
SELECT * FROM cells WHERE pk IS NOT NULL
