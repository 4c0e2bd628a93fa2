WITH u AS (SELECT user_id, min(create_time) AS register_time FROM user_register_facts_rows GROUP BY user_id),
f AS (SELECT user_id, min(order_create_time) AS first_order_time, count(DISTINCT order_id) AS orders
      FROM order_placed_facts_rows GROUP BY user_id)
SELECT u.user_id, u.register_time, f.first_order_time,
    CAST(CAST(f.first_order_time AS DATE) - CAST(u.register_time AS DATE) AS INTEGER) AS days_to_first_order,
    coalesce(f.orders, 0) AS orders
FROM u LEFT JOIN f USING (user_id)
