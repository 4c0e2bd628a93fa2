SELECT CAST(sum(order_amount) AS DECIMAL(38, 2)) AS order_total_amount
FROM province_order_window_summary_rows
WHERE dt = (SELECT max(dt) FROM province_order_window_summary_rows)
GROUP BY dt
