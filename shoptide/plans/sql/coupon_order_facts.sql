SELECT msg_offset, json_extract_string(data, '$.id') AS coupon_use_id,
    json_extract_string(data, '$.coupon_id') AS coupon_id, json_extract_string(data, '$.user_id') AS user_id,
    json_extract_string(data, '$.order_id') AS order_id,
    CAST(TRY_STRPTIME(json_extract_string(data, '$.using_time'), '%Y-%m-%d %H:%M:%S') AS DATE) AS date_id,
    TRY_STRPTIME(json_extract_string(data, '$.using_time'), '%Y-%m-%d %H:%M:%S') AS order_time
FROM shop_changes WHERE table_name = 'coupon_use' AND type = 'update' AND json_exists(old, '$.using_time')
