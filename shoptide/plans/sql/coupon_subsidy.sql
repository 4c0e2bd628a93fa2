SELECT CAST(sum(order_coupon_reduce_amount) AS DOUBLE) AS coupon_reduce_amount, CAST(sum(order_origin_total_amount) AS DOUBLE) AS origin_total_amount,
    CASE WHEN sum(order_origin_total_amount) = 0 THEN NULL
         ELSE CAST(sum(order_coupon_reduce_amount) AS DOUBLE) / CAST(sum(order_origin_total_amount) AS DOUBLE) END AS coupon_subsidy_rate
FROM order_window_summary_rows
WHERE dt = (SELECT max(dt) FROM order_window_summary_rows)
GROUP BY dt
