SELECT json_extract_string(data, '$.id') AS user_id,
    CAST(TRY_STRPTIME(json_extract_string(data, '$.create_time'), '%Y-%m-%d %H:%M:%S') AS DATE) AS date_id,
    TRY_STRPTIME(json_extract_string(data, '$.create_time'), '%Y-%m-%d %H:%M:%S') AS create_time,
    ts AS register_ts
FROM shop_changes WHERE table_name = 'user_info' AND type = 'insert'
