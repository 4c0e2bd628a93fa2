WITH cart AS (
    SELECT msg_offset, type,
        json_extract_string(data, '$.id') AS cart_id,
        json_extract_string(data, '$.user_id') AS user_id,
        json_extract_string(data, '$.sku_id') AS sku_id,
        TRY_CAST(json_extract_string(data, '$.sku_num') AS INTEGER) AS new_num,
        TRY_CAST(json_extract_string(old, '$.sku_num') AS INTEGER) AS old_num,
        json_extract_string(data, '$.source_type') AS source_type,
        TRY_STRPTIME(json_extract_string(data, '$.create_time'), '%Y-%m-%d %H:%M:%S') AS create_time,
        TRY_STRPTIME(json_extract_string(data, '$.operate_time'), '%Y-%m-%d %H:%M:%S') AS operate_time
    FROM shop_changes WHERE table_name = 'cart_info' AND type IN ('insert', 'update')
)
SELECT c.msg_offset, c.cart_id, c.user_id, c.sku_id,
    CASE WHEN c.type = 'insert' THEN c.new_num ELSE c.new_num - c.old_num END AS sku_num,
    c.source_type, d.dic_name AS source_type_name, c.create_time, c.operate_time,
    coalesce(c.operate_time, c.create_time) AS add_time
FROM cart c JOIN base_dic d ON d.dic_code = c.source_type
WHERE c.type = 'insert' OR (c.old_num IS NOT NULL AND c.new_num > c.old_num)
