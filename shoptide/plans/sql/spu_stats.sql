SELECT spu_id, spu_name, CAST(sum(order_count) AS BIGINT) AS order_count, count(DISTINCT user_id) AS uu_count,
    CAST(sum(order_amount) AS DECIMAL(38, 2)) AS order_amount
FROM spu_order_window_summary_rows
WHERE dt = (SELECT max(dt) FROM spu_order_window_summary_rows)
GROUP BY spu_id, spu_name
