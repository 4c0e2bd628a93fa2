WITH users AS (
    SELECT user_id, CAST(max(order_create_time) AS DATE) AS last_order_dt, count(DISTINCT order_id) AS orders,
        CAST(coalesce(sum(split_total_amount), 0) AS DECIMAL(38, 2)) AS amount
    FROM order_placed_facts_rows WHERE user_id IS NOT NULL AND order_create_time IS NOT NULL GROUP BY user_id
)
SELECT *,
    CAST(1 + 5 * (rank() OVER (ORDER BY last_order_dt) - 1) // count(*) OVER () AS INTEGER) AS recency_score,
    CAST(1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER () AS INTEGER) AS frequency_score,
    CAST(1 + 5 * (rank() OVER (ORDER BY amount) - 1) // count(*) OVER () AS INTEGER) AS monetary_score
FROM users
