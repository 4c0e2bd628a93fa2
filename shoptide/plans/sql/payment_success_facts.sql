WITH pay AS (
    SELECT json_extract_string(data, '$.order_id') AS order_id,
        json_extract_string(data, '$.payment_type') AS payment_type_code,
        TRY_STRPTIME(json_extract_string(data, '$.callback_time'), '%Y-%m-%d %H:%M:%S') AS callback_time
    FROM shop_changes
    WHERE table_name = 'payment_info' AND type = 'update'
      AND json_extract_string(data, '$.payment_status') = '1602'
      AND json_extract_string(old, '$.payment_status') IS NOT NULL
)
SELECT w.order_detail_id, w.order_id, w.user_id, w.sku_id, w.province_id, p.payment_type_code,
    d.dic_name AS payment_type_name, p.callback_time, w.sku_num, w.split_original_amount,
    w.split_activity_amount, w.split_coupon_amount, w.split_total_amount AS split_payment_amount
FROM layer_order_wide_rows w
JOIN pay p USING (order_id)
JOIN base_dic d ON d.dic_code = p.payment_type_code
WHERE w.type = 'insert'
