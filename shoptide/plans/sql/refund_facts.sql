WITH ref AS (
    SELECT json_extract_string(data, '$.id') AS refund_id,
        json_extract_string(data, '$.user_id') AS user_id,
        json_extract_string(data, '$.order_id') AS order_id,
        json_extract_string(data, '$.sku_id') AS sku_id,
        TRY_STRPTIME(json_extract_string(data, '$.create_time'), '%Y-%m-%d %H:%M:%S') AS create_time,
        json_extract_string(data, '$.refund_type') AS refund_type_code,
        json_extract_string(data, '$.refund_reason_type') AS refund_reason_type_code,
        json_extract_string(data, '$.refund_reason_txt') AS refund_reason_txt,
        TRY_CAST(json_extract_string(data, '$.refund_num') AS INTEGER) AS refund_num,
        TRY_CAST(json_extract_string(data, '$.refund_amount') AS DECIMAL(16, 2)) AS refund_amount
    FROM shop_changes WHERE table_name = 'order_refund_info' AND type = 'insert'
),
refunding AS (
    SELECT order_id, province_id FROM (
        SELECT json_extract_string(data, '$.id') AS order_id, json_extract_string(data, '$.province_id') AS province_id,
            row_number() OVER (PARTITION BY json_extract_string(data, '$.id') ORDER BY ts, msg_offset) AS rn
        FROM shop_changes
        WHERE table_name = 'order_info' AND type = 'update'
          AND json_extract_string(data, '$.order_status') = '1005' AND json_exists(old, '$.order_status')
    ) WHERE rn = 1
)
SELECT r.refund_id, r.user_id, r.order_id, r.sku_id, o.province_id, CAST(r.create_time AS DATE) AS date_id,
    r.create_time, r.refund_type_code, t.dic_name AS refund_type_name, r.refund_reason_type_code,
    rr.dic_name AS refund_reason_type_name, r.refund_reason_txt, r.refund_num, r.refund_amount
FROM ref r
LEFT JOIN refunding o USING (order_id)
LEFT JOIN base_dic t ON t.dic_code = r.refund_type_code
LEFT JOIN base_dic rr ON rr.dic_code = r.refund_reason_type_code
