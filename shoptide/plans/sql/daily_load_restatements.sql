-- Figures of each event day after each day of arrival.  Everything counts from the
-- day its first copy arrived; an order line from the day it was complete.
WITH log_days AS (SELECT value, min(CAST(arrival_ts AS DATE)) AS load_dt FROM app_log GROUP BY value),
views AS (
    SELECT a.load_dt, p.day AS dt, p.mid, p.is_entry
    FROM log_pages p JOIN log_distinct m USING (msg_offset) JOIN log_days a USING (value)
),
change_days AS (SELECT value, min(CAST(arrival_ts AS DATE)) AS load_dt FROM db_changes GROUP BY value),
inserts AS (
    SELECT c.table_name, c.data, a.load_dt, c.msg_offset
    FROM shop_changes c JOIN change_distinct m ON m.source = 'changes' AND m.msg_offset = c.msg_offset
    JOIN change_days a USING (value)
    WHERE c.type = 'insert'
),
links AS (
    SELECT table_name, json_extract_string(data, '$.order_detail_id') AS id, CASE WHEN row_number() OVER (
        PARTITION BY table_name, json_extract_string(data, '$.order_detail_id') ORDER BY load_dt, msg_offset) > 1 THEN load_dt END AS load_dt
    FROM inserts WHERE table_name IN ('order_detail_activity', 'order_detail_coupon')
),
lines AS (
    SELECT greatest(l.load_dt, h.load_dt, a.load_dt, c.load_dt) AS load_dt,
        CAST(TRY_STRPTIME(json_extract_string(l.data, '$.create_time'), '%Y-%m-%d %H:%M:%S') AS DATE) AS dt,
        TRY_CAST(json_extract_string(l.data, '$.split_total_amount') AS DECIMAL(16, 2)) AS amount
    FROM inserts l
    JOIN inserts h ON h.table_name = 'order_info' AND json_extract_string(h.data, '$.id') = json_extract_string(l.data, '$.order_id')
    JOIN base_dic d ON d.dic_code = json_extract_string(l.data, '$.source_type')
    LEFT JOIN links a ON a.table_name = 'order_detail_activity' AND a.id = json_extract_string(l.data, '$.id')
    LEFT JOIN links c ON c.table_name = 'order_detail_coupon' AND c.id = json_extract_string(l.data, '$.id')
    WHERE l.table_name = 'order_detail'
),
steps AS (
    SELECT load_dt, dt, 1 AS page_views, 0 AS visitors, 0::DECIMAL(38, 2) AS gmv FROM views
    UNION ALL
    SELECT min(load_dt), dt, 0, 1, 0 FROM views WHERE is_entry GROUP BY dt, mid
    UNION ALL
    SELECT load_dt, dt, 0, 0, coalesce(amount, 0) FROM lines WHERE dt IS NOT NULL
),
days AS (
    SELECT load_dt, dt, sum(page_views) AS page_views, sum(visitors) AS visitors, sum(gmv) AS gmv
    FROM steps GROUP BY load_dt, dt
    HAVING sum(page_views) <> 0 OR sum(visitors) <> 0 OR sum(gmv) <> 0
)
SELECT load_dt, dt, CAST(sum(page_views) OVER w AS BIGINT) AS page_views, CAST(sum(visitors) OVER w AS BIGINT) AS visitors,
    CAST(sum(gmv) OVER w AS DECIMAL(38, 2)) AS gmv
FROM days WINDOW w AS (PARTITION BY dt ORDER BY load_dt)
