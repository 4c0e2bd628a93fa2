SELECT trademark_id, trademark_name, CAST(sum(order_amount) AS DECIMAL(38, 2)) AS order_amount
FROM spu_order_window_summary_rows
WHERE dt = (SELECT max(dt) FROM spu_order_window_summary_rows)
GROUP BY trademark_id, trademark_name
