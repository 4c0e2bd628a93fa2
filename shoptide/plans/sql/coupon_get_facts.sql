SELECT json_extract_string(data, '$.id') AS coupon_use_id, json_extract_string(data, '$.coupon_id') AS coupon_id,
    json_extract_string(data, '$.user_id') AS user_id,
    CAST(TRY_STRPTIME(json_extract_string(data, '$.get_time'), '%Y-%m-%d %H:%M:%S') AS DATE) AS date_id,
    TRY_STRPTIME(json_extract_string(data, '$.get_time'), '%Y-%m-%d %H:%M:%S') AS get_time
FROM shop_changes WHERE table_name = 'coupon_use' AND type = 'insert'
