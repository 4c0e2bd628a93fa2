WITH g AS (
    SELECT coupon_use_id, arg_min(coupon_id, (get_time, coupon_id)) AS coupon_id,
        arg_min(user_id, (get_time, coupon_id)) AS user_id, min(get_time) AS get_time
    FROM coupon_get_facts_rows GROUP BY coupon_use_id
),
o AS (
    SELECT coupon_use_id, min(order_time) AS order_time, arg_min(order_id, (order_time, msg_offset)) AS order_id
    FROM coupon_order_facts_rows WHERE order_time IS NOT NULL GROUP BY coupon_use_id
),
p AS (SELECT coupon_use_id, min(payment_time) AS payment_time FROM coupon_pay_facts_rows GROUP BY coupon_use_id)
SELECT g.coupon_use_id, g.coupon_id, g.user_id, g.get_time, o.order_time, o.order_id, p.payment_time,
    (epoch_ms(p.payment_time) - epoch_ms(g.get_time))::DOUBLE / 3600000.0 AS hours_to_use
FROM g LEFT JOIN o USING (coupon_use_id) LEFT JOIN p USING (coupon_use_id)
