WITH d AS (SELECT max(dt) AS day FROM home_detail_window_summary_rows)
SELECT 'home' AS page_id, CAST(coalesce(sum(home_uv_ct), 0) AS BIGINT) AS uv_ct FROM home_detail_window_summary_rows WHERE dt = (SELECT day FROM d)
UNION ALL SELECT 'good_detail', CAST(coalesce(sum(good_detail_uv_ct), 0) AS BIGINT) FROM home_detail_window_summary_rows WHERE dt = (SELECT day FROM d)
UNION ALL SELECT 'cart', CAST(coalesce(sum(cart_add_uu_ct), 0) AS BIGINT) FROM cart_add_uu_window_summary_rows WHERE dt = (SELECT day FROM d)
UNION ALL SELECT 'trade', CAST(coalesce(sum(order_unique_user_count), 0) AS BIGINT) FROM order_window_summary_rows WHERE dt = (SELECT day FROM d)
UNION ALL SELECT 'payment', CAST(coalesce(sum(payment_suc_unique_user_count), 0) AS BIGINT) FROM payment_window_summary_rows WHERE dt = (SELECT day FROM d)
