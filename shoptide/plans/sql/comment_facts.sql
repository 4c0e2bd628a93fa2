SELECT json_extract_string(c.data, '$.id') AS comment_id, json_extract_string(c.data, '$.user_id') AS user_id,
    json_extract_string(c.data, '$.sku_id') AS sku_id, json_extract_string(c.data, '$.order_id') AS order_id,
    CAST(TRY_STRPTIME(json_extract_string(c.data, '$.create_time'), '%Y-%m-%d %H:%M:%S') AS DATE) AS date_id,
    TRY_STRPTIME(json_extract_string(c.data, '$.create_time'), '%Y-%m-%d %H:%M:%S') AS create_time,
    json_extract_string(c.data, '$.appraise') AS appraise_code, d.dic_name AS appraise_name
FROM shop_changes c LEFT JOIN base_dic d ON d.dic_code = json_extract_string(c.data, '$.appraise')
WHERE c.table_name = 'comment_info' AND c.type = 'insert'
