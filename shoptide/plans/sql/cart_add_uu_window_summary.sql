WITH firsts AS (
    SELECT add_time AS ts FROM (
        SELECT add_time, row_number() OVER (PARTITION BY user_id, CAST(add_time AS DATE) ORDER BY add_time, msg_offset) AS rn
        FROM cart_add_facts_rows WHERE add_time IS NOT NULL
    ) WHERE rn = 1
),
stamped AS (SELECT *, epoch_ms(epoch_ms(ts) - (((epoch_ms(ts) % 10000) + 10000) % 10000)) AS stt FROM firsts)
SELECT stt, stt + INTERVAL 10 SECOND AS edt, CAST(stt AS DATE) AS dt, count(*) AS cart_add_uu_ct
FROM stamped GROUP BY stt
