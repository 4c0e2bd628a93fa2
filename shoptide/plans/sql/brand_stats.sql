WITH d AS (SELECT max(dt) AS day FROM spu_order_window_summary_rows),
o AS (
    SELECT trademark_id, CAST(sum(order_count) AS BIGINT) AS order_count, count(DISTINCT user_id) AS uu_count,
        CAST(sum(order_amount) AS DECIMAL(38, 2)) AS order_amount
    FROM spu_order_window_summary_rows WHERE dt = (SELECT day FROM d) GROUP BY trademark_id
),
r AS (
    SELECT trademark_id, CAST(sum(refund_count) AS BIGINT) AS refund_count, count(DISTINCT user_id) AS refund_uu_count
    FROM refund_window_summary_rows WHERE dt = (SELECT day FROM d) GROUP BY trademark_id
),
names AS (
    SELECT trademark_id, arg_max(trademark_name, (stt, trademark_name)) AS trademark_name FROM (
        SELECT stt, trademark_id, trademark_name FROM spu_order_window_summary_rows WHERE dt = (SELECT day FROM d)
        UNION ALL SELECT stt, trademark_id, trademark_name FROM refund_window_summary_rows WHERE dt = (SELECT day FROM d)
    ) GROUP BY trademark_id
)
SELECT n.trademark_id, n.trademark_name,
    coalesce(o.order_count, 0) AS order_count, coalesce(o.uu_count, 0) AS uu_count,
    coalesce(o.order_amount, 0) AS order_amount, coalesce(r.refund_count, 0) AS refund_count,
    coalesce(r.refund_uu_count, 0) AS refund_uu_count
FROM names n
LEFT JOIN o ON o.trademark_id IS NOT DISTINCT FROM n.trademark_id
LEFT JOIN r ON r.trademark_id IS NOT DISTINCT FROM n.trademark_id
