SELECT date_id, refund_type_code, max(refund_type_name) AS refund_type_name, refund_reason_type_code,
    max(refund_reason_type_name) AS refund_reason_type_name, count(*) AS refunds,
    CAST(coalesce(sum(refund_num), 0) AS BIGINT) AS units, CAST(sum(refund_amount) AS DECIMAL(38, 2)) AS amount
FROM (
    SELECT *, row_number() OVER (PARTITION BY refund_id ORDER BY create_time, refund_id) AS rn FROM refund_facts_rows
) WHERE rn = 1
GROUP BY date_id, refund_type_code, refund_reason_type_code
