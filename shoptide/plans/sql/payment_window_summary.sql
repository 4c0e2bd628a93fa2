WITH lines AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY order_detail_id ORDER BY callback_time, order_id) AS rn
        FROM payment_success_facts_rows
    ) WHERE rn = 1 AND callback_time IS NOT NULL
),
flags AS (
    SELECT callback_time AS ts,
        CASE WHEN row_number() OVER (PARTITION BY user_id, CAST(callback_time AS DATE) ORDER BY callback_time, order_detail_id) = 1 THEN 1 ELSE 0 END AS uniq,
        CASE WHEN row_number() OVER (PARTITION BY user_id ORDER BY callback_time, order_detail_id) = 1 THEN 1 ELSE 0 END AS new
    FROM lines
),
stamped AS (SELECT *, epoch_ms(epoch_ms(ts) - (((epoch_ms(ts) % 10000) + 10000) % 10000)) AS stt FROM flags WHERE uniq = 1 OR new = 1)
SELECT stt, stt + INTERVAL 10 SECOND AS edt, CAST(stt AS DATE) AS dt,
    CAST(sum(uniq) AS BIGINT) AS payment_suc_unique_user_count, CAST(sum(new) AS BIGINT) AS payment_new_user_count
FROM stamped GROUP BY stt
