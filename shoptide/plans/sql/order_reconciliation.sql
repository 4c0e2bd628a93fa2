WITH typed AS (
    SELECT *, json_extract_string(data, '$.id') AS id, json_extract_string(data, '$.order_id') AS order_id,
        row_number() OVER (PARTITION BY table_name, type, json_extract_string(data, '$.id') ORDER BY ts_s DESC, msg_offset DESC) AS rn
    FROM shop_changes
    WHERE json_extract_string(data, '$.id') IS NOT NULL AND (
        (table_name IN ('order_info', 'order_detail') AND type = 'insert')
        OR (table_name = 'payment_info' AND type = 'update' AND json_extract_string(data, '$.payment_status') = '1602'
            AND json_extract_string(old, '$.payment_status') IS NOT NULL))
),
money AS (
    SELECT table_name, CASE WHEN table_name = 'order_info' THEN id ELSE order_id END AS order_id,
        coalesce(TRY_CAST(json_extract_string(data, '$.original_total_amount') AS DECIMAL(16, 2)), 0) AS original,
        coalesce(TRY_CAST(json_extract_string(data, '$.activity_reduce_amount') AS DECIMAL(16, 2)), 0) AS activity,
        coalesce(TRY_CAST(json_extract_string(data, '$.coupon_reduce_amount') AS DECIMAL(16, 2)), 0) AS coupon,
        coalesce(TRY_CAST(json_extract_string(data, '$.total_amount') AS DECIMAL(16, 2)), 0) AS total,
        coalesce(TRY_CAST(json_extract_string(data, '$.sku_num') AS INTEGER)
            * TRY_CAST(json_extract_string(data, '$.order_price') AS DECIMAL(16, 2)), 0) AS price,
        coalesce(TRY_CAST(json_extract_string(data, '$.split_activity_amount') AS DECIMAL(16, 2)), 0) AS split_activity,
        coalesce(TRY_CAST(json_extract_string(data, '$.split_coupon_amount') AS DECIMAL(16, 2)), 0) AS split_coupon
    FROM typed WHERE rn = 1
),
head AS (SELECT * FROM money WHERE table_name = 'order_info'),
line AS (
    SELECT order_id, count(*) AS lines, sum(price) AS price, sum(split_activity) AS activity, sum(split_coupon) AS coupon
    FROM money WHERE table_name = 'order_detail' GROUP BY order_id
),
pay AS (SELECT order_id, count(*) AS payments, sum(total) AS total FROM money WHERE table_name = 'payment_info' GROUP BY order_id),
marked AS (
    SELECT DISTINCT json_extract_string(data, '$.id') AS order_id FROM shop_changes
    WHERE table_name = 'order_info' AND json_extract_string(data, '$.order_status') = '1002'
),
ids AS (SELECT DISTINCT order_id FROM money WHERE order_id IS NOT NULL),
compared AS (
    SELECT ids.order_id, coalesce(lines, 0) AS lines, coalesce(payments, 0) AS payments, marked.order_id IS NOT NULL AS marked_paid,
        head.original - coalesce(line.price, 0) AS original_diff, head.activity - coalesce(line.activity, 0) AS activity_diff,
        head.coupon - coalesce(line.coupon, 0) AS coupon_diff, pay.total - head.total AS paid_diff, head.order_id IS NOT NULL AS headed
    FROM ids LEFT JOIN head USING (order_id) LEFT JOIN line USING (order_id) LEFT JOIN pay USING (order_id)
    LEFT JOIN marked ON marked.order_id = ids.order_id
)
SELECT order_id, lines, payments, marked_paid, original_diff, activity_diff, coupon_diff, paid_diff,
    headed AND lines > 0 AND original_diff = 0 AND activity_diff = 0 AND coupon_diff = 0 AND coalesce(paid_diff, 0) = 0
        AND marked_paid = (payments > 0) AS reconciled
FROM compared
