SELECT order_detail_id, order_id, user_id, province_id, sku_id, sku_num, header_operate_time AS cancel_time,
    split_total_amount
FROM layer_order_wide_rows
WHERE type = 'update' AND json_extract_string(old, '$.order_status') IS NOT NULL AND order_status = '1003'
