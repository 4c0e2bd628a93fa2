WITH firsts AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY refund_id ORDER BY create_time, refund_id) AS rn FROM refund_facts_rows
    ) WHERE rn = 1 AND create_time IS NOT NULL
),
stamped AS (
    SELECT f.user_id, s.tm_id AS trademark_id, s.tm_name AS trademark_name, s.category1_id, s.category1_name,
        s.category2_id, s.category2_name, s.category3_id, s.category3_name,
        epoch_ms(epoch_ms(f.create_time) - (((epoch_ms(f.create_time) % 10000) + 10000) % 10000)) AS stt
    FROM firsts f LEFT JOIN sku_dimension_flat_rows s USING (sku_id)
)
SELECT stt, stt + INTERVAL 10 SECOND AS edt, CAST(stt AS DATE) AS dt, user_id, trademark_id, trademark_name,
    category1_id, category1_name, category2_id, category2_name, category3_id, category3_name, count(*) AS refund_count
FROM stamped
GROUP BY stt, user_id, trademark_id, trademark_name, category1_id, category1_name, category2_id, category2_name,
    category3_id, category3_name
