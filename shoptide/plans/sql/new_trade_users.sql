WITH d AS (SELECT max(dt) AS day FROM order_window_summary_rows)
SELECT 'order' AS type, CAST(coalesce(sum(order_new_user_count), 0) AS BIGINT) AS user_ct FROM order_window_summary_rows WHERE dt = (SELECT day FROM d)
UNION ALL SELECT 'payment', CAST(coalesce(sum(payment_new_user_count), 0) AS BIGINT) FROM payment_window_summary_rows WHERE dt = (SELECT day FROM d)
