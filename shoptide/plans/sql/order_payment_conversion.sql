WITH o AS (
    SELECT json_extract_string(data, '$.id') AS order_id, type, ts, msg_offset,
        json_extract_string(data, '$.order_status') AS status,
        CAST(TRY_STRPTIME(json_extract_string(data, '$.create_time'), '%Y-%m-%d %H:%M:%S') AS DATE) AS day
    FROM shop_changes WHERE table_name = 'order_info' AND type IN ('insert', 'update')
),
per_order AS (
    SELECT order_id,
        arg_min(day, (ts, msg_offset)) FILTER (WHERE type = 'insert') AS dt,
        bool_or(type = 'insert') AS placed, bool_or(status = '1002') AS paid,
        bool_or(status = '1003') AS cancelled, bool_or(status = '1005') AS refunding
    FROM o GROUP BY order_id
)
SELECT dt, count(*) AS placed, count(*) FILTER (WHERE paid) AS paid, count(*) FILTER (WHERE cancelled) AS cancelled,
    count(*) FILTER (WHERE refunding) AS refunding,
    (count(*) FILTER (WHERE paid))::DOUBLE / count(*)::DOUBLE AS conversion
FROM per_order WHERE placed GROUP BY dt
