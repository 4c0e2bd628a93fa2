WITH refunds AS (
    SELECT sku_id FROM (
        SELECT sku_id, row_number() OVER (PARTITION BY refund_id ORDER BY create_time, refund_id) AS rn FROM refund_facts_rows
    ) WHERE rn = 1
),
rows AS (
    SELECT sku_id, sku_num AS cart_qty, 0 AS favors, 0 AS lines, 0 AS units, 0 AS refunds, 0 AS good, 0 AS neutral, 0 AS bad, 0 AS other_comments FROM cart_add_facts_rows
    UNION ALL SELECT sku_id, 0, 1, 0, 0, 0, 0, 0, 0, 0 FROM favor_add_facts_rows
    UNION ALL SELECT sku_id, 0, 0, 1, sku_num, 0, 0, 0, 0, 0 FROM order_placed_facts_rows
    UNION ALL SELECT sku_id, 0, 0, 0, 0, 1, 0, 0, 0, 0 FROM refunds
    UNION ALL SELECT sku_id, 0, 0, 0, 0, 0,
        CASE WHEN appraise_code = '1201' THEN 1 ELSE 0 END, CASE WHEN appraise_code = '1202' THEN 1 ELSE 0 END,
        CASE WHEN appraise_code = '1203' THEN 1 ELSE 0 END,
        CASE WHEN appraise_code IN ('1201', '1202', '1203') THEN 0 ELSE 1 END
    FROM comment_facts_rows
)
SELECT sku_id, CAST(coalesce(sum(cart_qty), 0) AS BIGINT) AS cart_qty, CAST(sum(favors) AS BIGINT) AS favors,
    CAST(sum(lines) AS BIGINT) AS lines, CAST(coalesce(sum(units), 0) AS BIGINT) AS units,
    CAST(sum(refunds) AS BIGINT) AS refunds, CAST(sum(good) AS BIGINT) AS good,
    CAST(sum(neutral) AS BIGINT) AS neutral, CAST(sum(bad) AS BIGINT) AS bad,
    CAST(sum(other_comments) AS BIGINT) AS other_comments
FROM rows GROUP BY sku_id
