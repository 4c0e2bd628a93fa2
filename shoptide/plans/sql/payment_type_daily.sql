SELECT CAST(callback_time AS DATE) AS dt, payment_type_code, max(payment_type_name) AS payment_type_name,
    count(*) AS lines, count(DISTINCT order_id) AS orders, count(DISTINCT user_id) AS users,
    CAST(sum(split_payment_amount) AS DECIMAL(38, 2)) AS amount
FROM (
    SELECT *, row_number() OVER (PARTITION BY order_detail_id ORDER BY callback_time, order_id) AS rn
    FROM payment_success_facts_rows
) WHERE rn = 1
GROUP BY 1, payment_type_code
