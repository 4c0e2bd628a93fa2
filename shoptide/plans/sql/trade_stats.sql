WITH d AS (SELECT max(dt) AS day FROM spu_order_window_summary_rows)
SELECT 'order_count' AS type, CAST(coalesce(sum(order_count), 0) AS BIGINT) AS value FROM spu_order_window_summary_rows WHERE dt = (SELECT day FROM d)
UNION ALL SELECT 'order_users', count(DISTINCT user_id) FROM spu_order_window_summary_rows WHERE dt = (SELECT day FROM d)
UNION ALL SELECT 'refund_count', CAST(coalesce(sum(refund_count), 0) AS BIGINT) FROM refund_window_summary_rows WHERE dt = (SELECT day FROM d)
UNION ALL SELECT 'refund_users', count(DISTINCT user_id) FROM refund_window_summary_rows WHERE dt = (SELECT day FROM d)
