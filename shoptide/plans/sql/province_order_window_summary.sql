WITH provinces AS (
    SELECT pk AS province_id, max(value) FILTER (WHERE column_name = 'name') AS province_name
    FROM layer_dim_cells_rows WHERE sink_table = 'dim_base_province' GROUP BY pk
),
stamped AS (SELECT *, epoch_ms(epoch_ms(order_create_time) - (((epoch_ms(order_create_time) % 10000) + 10000) % 10000)) AS stt
            FROM order_line_latest_rows WHERE order_create_time IS NOT NULL),
agg AS (
    SELECT stt, province_id, count(DISTINCT order_id) AS order_count,
        CAST(sum(split_total_amount) AS DECIMAL(38, 2)) AS order_amount
    FROM stamped GROUP BY stt, province_id
)
SELECT a.stt, a.stt + INTERVAL 10 SECOND AS edt, CAST(a.stt AS DATE) AS dt, a.province_id,
    coalesce(p.province_name, '') AS province_name, a.order_count, a.order_amount
FROM agg a LEFT JOIN provinces p USING (province_id)
