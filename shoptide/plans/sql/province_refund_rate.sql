WITH refunds AS (
    SELECT province_id, date_id FROM (
        SELECT *, row_number() OVER (PARTITION BY refund_id ORDER BY create_time, refund_id) AS rn FROM refund_facts_rows
    ) WHERE rn = 1
),
rows AS (
    SELECT province_id, CAST(order_create_time AS DATE) AS dt, 1 AS line, 0 AS refund FROM order_line_latest_rows
    UNION ALL SELECT province_id, date_id, 0, 1 FROM refunds
)
SELECT dt, province_id, CAST(sum(line) AS BIGINT) AS lines, CAST(sum(refund) AS BIGINT) AS refunds,
    CASE WHEN sum(line) > 0 THEN sum(refund)::DOUBLE / sum(line)::DOUBLE END AS refund_rate
FROM rows WHERE dt IS NOT NULL GROUP BY dt, province_id
