WITH lines AS (
    SELECT json_extract_string(data, '$.id') AS order_detail_id,
        json_extract_string(data, '$.order_id') AS order_id,
        json_extract_string(data, '$.sku_id') AS sku_id,
        TRY_CAST(json_extract_string(data, '$.sku_num') AS INTEGER) AS sku_num,
        TRY_CAST(json_extract_string(data, '$.order_price') AS DECIMAL(16, 2)) AS order_price,
        TRY_STRPTIME(json_extract_string(data, '$.create_time'), '%Y-%m-%d %H:%M:%S') AS order_create_time,
        json_extract_string(data, '$.source_type') AS source_type,
        TRY_CAST(json_extract_string(data, '$.split_activity_amount') AS DECIMAL(16, 2)) AS split_activity_amount,
        TRY_CAST(json_extract_string(data, '$.split_coupon_amount') AS DECIMAL(16, 2)) AS split_coupon_amount,
        TRY_CAST(json_extract_string(data, '$.split_total_amount') AS DECIMAL(16, 2)) AS split_total_amount
    FROM shop_changes WHERE table_name = 'order_detail' AND type = 'insert'
),
heads AS (
    SELECT json_extract_string(data, '$.id') AS order_id, msg_offset AS header_offset, ts AS header_ts, type, old,
        json_extract_string(data, '$.order_status') AS order_status,
        json_extract_string(data, '$.user_id') AS user_id,
        json_extract_string(data, '$.province_id') AS province_id,
        TRY_STRPTIME(json_extract_string(data, '$.operate_time'), '%Y-%m-%d %H:%M:%S') AS header_operate_time
    FROM shop_changes WHERE table_name = 'order_info' AND type IN ('insert', 'update')
),
act AS (
    SELECT json_extract_string(data, '$.order_detail_id') AS order_detail_id,
        json_extract_string(data, '$.activity_id') AS activity_id,
        json_extract_string(data, '$.activity_rule_id') AS activity_rule_id
    FROM shop_changes WHERE table_name = 'order_detail_activity' AND type = 'insert'
),
cpn AS (
    SELECT json_extract_string(data, '$.order_detail_id') AS order_detail_id,
        json_extract_string(data, '$.coupon_id') AS coupon_id
    FROM shop_changes WHERE table_name = 'order_detail_coupon' AND type = 'insert'
)
SELECT l.order_detail_id, l.order_id, h.header_offset, h.header_ts, h.type, h.old, h.order_status, h.user_id,
    h.province_id, l.sku_id, l.sku_num, l.order_create_time, d.dic_name AS source_type_name,
    a.activity_id, a.activity_rule_id, c.coupon_id,
    CAST(l.sku_num * l.order_price AS DECIMAL(16, 2)) AS split_original_amount,
    l.split_activity_amount, l.split_coupon_amount, l.split_total_amount, h.header_operate_time
FROM lines l
JOIN heads h USING (order_id)
LEFT JOIN act a USING (order_detail_id)
LEFT JOIN cpn c USING (order_detail_id)
JOIN base_dic d ON d.dic_code = l.source_type
