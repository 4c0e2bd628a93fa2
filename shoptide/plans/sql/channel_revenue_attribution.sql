SELECT CAST(o.order_create_time AS DATE) AS dt, v.ch, count(DISTINCT o.order_id) AS orders,
    count(DISTINCT o.user_id) AS buyers, CAST(coalesce(sum(o.split_total_amount), 0) AS DECIMAL(38, 2)) AS amount
FROM order_placed_facts_rows o
LEFT JOIN LATERAL (
    SELECT arg_max(coalesce(p.ch, chr(0)), p.ts_ms::HUGEINT * 100000000000 + p.msg_offset) AS last
    FROM log_pages p WHERE p.uid = o.user_id AND p.ts <= o.order_create_time
) AS found ON true
LEFT JOIN LATERAL (SELECT nullif(found.last, chr(0)) AS ch) AS v ON true
WHERE o.order_create_time IS NOT NULL
GROUP BY 1, 2
