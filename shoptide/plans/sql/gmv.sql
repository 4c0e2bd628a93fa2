SELECT CAST(coalesce(sum(order_amount), 0) AS DECIMAL(38, 2)) AS gmv
FROM province_order_window_summary_rows
WHERE dt = (SELECT max(dt) FROM province_order_window_summary_rows)
