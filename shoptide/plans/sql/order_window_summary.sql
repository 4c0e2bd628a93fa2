WITH flags AS (
    SELECT order_create_time AS ts, split_activity_amount, split_coupon_amount, split_original_amount,
        CASE WHEN row_number() OVER (PARTITION BY user_id, CAST(order_create_time AS DATE) ORDER BY order_create_time, order_detail_id) = 1 THEN 1 ELSE 0 END AS uniq,
        CASE WHEN row_number() OVER (PARTITION BY user_id ORDER BY order_create_time, order_detail_id) = 1 THEN 1 ELSE 0 END AS new
    FROM order_line_latest_rows WHERE order_create_time IS NOT NULL
),
stamped AS (SELECT *, epoch_ms(epoch_ms(ts) - (((epoch_ms(ts) % 10000) + 10000) % 10000)) AS stt FROM flags)
SELECT stt, stt + INTERVAL 10 SECOND AS edt, CAST(stt AS DATE) AS dt,
    CAST(sum(uniq) AS BIGINT) AS order_unique_user_count, CAST(sum(new) AS BIGINT) AS order_new_user_count,
    CAST(sum(coalesce(split_activity_amount, 0)) AS DECIMAL(38, 2)) AS order_activity_reduce_amount,
    CAST(sum(coalesce(split_coupon_amount, 0)) AS DECIMAL(38, 2)) AS order_coupon_reduce_amount,
    CAST(sum(coalesce(split_original_amount, 0)) AS DECIMAL(38, 2)) AS order_origin_total_amount
FROM stamped GROUP BY stt
