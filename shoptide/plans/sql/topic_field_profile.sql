WITH messages AS (
    SELECT 'log' AS source, kind, msg_offset, ts, j FROM log_raw_records
    UNION ALL
    SELECT source, database || '.' || table_name, msg_offset, ts, j FROM changes JOIN change_checked USING (source, msg_offset)
),
fields AS (
    SELECT DISTINCT source, kind, msg_offset, ts, regexp_replace(t.fullkey[3:], '\[\d+\]', '[]', 'g') AS path,
        CASE t.type WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' WHEN 'VARCHAR' THEN 'string'
            WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' ELSE 'number' END AS json_type
    FROM messages, json_tree(messages.j) AS t WHERE t.fullkey <> '$'
),
kinds AS (SELECT source, kind, count(*) AS n FROM messages GROUP BY ALL)
SELECT source, kind, path, json_type, count(*) AS messages, count(*)::DOUBLE / any_value(n) AS share,
    min(ts) AS first_seen, max(ts) AS last_seen
FROM fields JOIN kinds USING (source, kind) GROUP BY source, kind, path, json_type
