SELECT order_id, user_id, province_id, order_status, total_amount, activity_reduce_amount, coupon_reduce_amount,
    original_total_amount, create_time, operate_time, last_change_ts
FROM (
    SELECT json_extract_string(data, '$.id') AS order_id, json_extract_string(data, '$.user_id') AS user_id,
        json_extract_string(data, '$.province_id') AS province_id,
        json_extract_string(data, '$.order_status') AS order_status,
        TRY_CAST(json_extract_string(data, '$.total_amount') AS DECIMAL(16, 2)) AS total_amount,
        TRY_CAST(json_extract_string(data, '$.activity_reduce_amount') AS DECIMAL(16, 2)) AS activity_reduce_amount,
        TRY_CAST(json_extract_string(data, '$.coupon_reduce_amount') AS DECIMAL(16, 2)) AS coupon_reduce_amount,
        TRY_CAST(json_extract_string(data, '$.original_total_amount') AS DECIMAL(16, 2)) AS original_total_amount,
        TRY_STRPTIME(json_extract_string(data, '$.create_time'), '%Y-%m-%d %H:%M:%S') AS create_time,
        TRY_STRPTIME(json_extract_string(data, '$.operate_time'), '%Y-%m-%d %H:%M:%S') AS operate_time,
        ts AS last_change_ts, type,
        max(struct_pack(ts := ts, o := msg_offset)) FILTER (WHERE type = 'delete')
            OVER (PARTITION BY json_extract_string(data, '$.id')) AS deleted,
        max(struct_pack(ts := ts, o := msg_offset)) FILTER (WHERE type = 'insert')
            OVER (PARTITION BY json_extract_string(data, '$.id')) AS inserted,
        row_number() OVER (PARTITION BY json_extract_string(data, '$.id') ORDER BY ts DESC, msg_offset DESC) AS rn
    FROM shop_changes WHERE table_name = 'order_info' AND type IN ('insert', 'update', 'delete')
) WHERE rn = 1 AND (deleted IS NULL OR inserted > deleted)
