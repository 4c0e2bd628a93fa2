WITH stamped AS (
    SELECT l.*, s.tm_id AS trademark_id, s.tm_name AS trademark_name, s.category1_id, s.category1_name,
        s.category2_id, s.category2_name, s.category3_id, s.category3_name, s.spu_id, s.spu_name,
        epoch_ms(epoch_ms(order_create_time) - (((epoch_ms(order_create_time) % 10000) + 10000) % 10000)) AS stt
    FROM order_line_latest_rows l LEFT JOIN sku_dimension_flat_rows s USING (sku_id)
    WHERE l.order_create_time IS NOT NULL
)
SELECT stt, stt + INTERVAL 10 SECOND AS edt, CAST(stt AS DATE) AS dt, user_id, trademark_id, trademark_name,
    category1_id, category1_name, category2_id, category2_name, category3_id, category3_name, spu_id, spu_name,
    count(DISTINCT order_id) AS order_count, CAST(sum(split_total_amount) AS DECIMAL(38, 2)) AS order_amount
FROM stamped
GROUP BY stt, user_id, trademark_id, trademark_name, category1_id, category1_name, category2_id, category2_name,
    category3_id, category3_name, spu_id, spu_name
