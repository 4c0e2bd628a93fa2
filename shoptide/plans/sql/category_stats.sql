WITH d AS (SELECT max(dt) AS day FROM spu_order_window_summary_rows),
o AS (
    SELECT category1_id, category2_id, category3_id, CAST(sum(order_count) AS BIGINT) AS order_count,
        count(DISTINCT user_id) AS uu_count, CAST(sum(order_amount) AS DECIMAL(38, 2)) AS order_amount
    FROM spu_order_window_summary_rows WHERE dt = (SELECT day FROM d) GROUP BY ALL
),
r AS (
    SELECT category1_id, category2_id, category3_id, CAST(sum(refund_count) AS BIGINT) AS refund_count,
        count(DISTINCT user_id) AS refund_uu_count
    FROM refund_window_summary_rows WHERE dt = (SELECT day FROM d) GROUP BY ALL
),
names AS (
    SELECT category1_id, category2_id, category3_id,
        arg_max(struct_pack(a := category1_name, b := category2_name, c := category3_name),
                (stt, category1_name, category2_name, category3_name)) AS n
    FROM (
        SELECT stt, category1_id, category2_id, category3_id, category1_name, category2_name, category3_name
        FROM spu_order_window_summary_rows WHERE dt = (SELECT day FROM d)
        UNION ALL
        SELECT stt, category1_id, category2_id, category3_id, category1_name, category2_name, category3_name
        FROM refund_window_summary_rows WHERE dt = (SELECT day FROM d)
    ) GROUP BY category1_id, category2_id, category3_id
)
SELECT n.category1_id, n.category2_id, n.category3_id, n.n.a AS category1_name, n.n.b AS category2_name,
    n.n.c AS category3_name,
    coalesce(o.order_count, 0) AS order_count, coalesce(o.uu_count, 0) AS uu_count,
    coalesce(o.order_amount, 0) AS order_amount, coalesce(r.refund_count, 0) AS refund_count,
    coalesce(r.refund_uu_count, 0) AS refund_uu_count
FROM names n
LEFT JOIN o ON o.category1_id IS NOT DISTINCT FROM n.category1_id AND o.category2_id IS NOT DISTINCT FROM n.category2_id
    AND o.category3_id IS NOT DISTINCT FROM n.category3_id
LEFT JOIN r ON r.category1_id IS NOT DISTINCT FROM n.category1_id AND r.category2_id IS NOT DISTINCT FROM n.category2_id
    AND r.category3_id IS NOT DISTINCT FROM n.category3_id
