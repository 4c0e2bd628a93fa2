SELECT province_id, province_name, CAST(sum(order_count) AS BIGINT) AS order_count
FROM province_order_window_summary_rows
WHERE dt = (SELECT max(dt) FROM province_order_window_summary_rows)
GROUP BY province_id, province_name
