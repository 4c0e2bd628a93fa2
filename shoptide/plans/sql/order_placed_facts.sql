SELECT order_detail_id, order_id, user_id, province_id, sku_id, sku_num, order_create_time, activity_id,
    coupon_id, split_original_amount, split_activity_amount, split_coupon_amount, split_total_amount
FROM layer_order_wide_rows WHERE type = 'insert'
