SELECT msg_offset, json_extract_string(data, '$.id') AS favor_id, json_extract_string(data, '$.user_id') AS user_id,
    json_extract_string(data, '$.sku_id') AS sku_id,
    CAST(TRY_STRPTIME(json_extract_string(data, '$.create_time'), '%Y-%m-%d %H:%M:%S') AS DATE) AS date_id,
    TRY_STRPTIME(json_extract_string(data, '$.create_time'), '%Y-%m-%d %H:%M:%S') AS create_time
FROM shop_changes
WHERE table_name = 'favor_info' AND (
    type = 'insert'
    OR (type = 'update' AND json_extract_string(old, '$.is_cancel') = '1'
        AND json_extract_string(data, '$.is_cancel') = '0'))
