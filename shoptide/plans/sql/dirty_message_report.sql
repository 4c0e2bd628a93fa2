WITH log_valid AS (SELECT value, valid FROM log_checked WHERE value IS NOT NULL),
change_ok AS (
    SELECT d.value, c.ok FROM change_distinct d JOIN change_checked c USING (source, msg_offset)
    WHERE d.source = 'changes' AND d.value IS NOT NULL
),
msgs AS (
    SELECT 'log' AS topic, a.msg_offset, a.arrival_ts, a.value, coalesce(v.valid, false) AS good
    FROM app_log a LEFT JOIN log_valid v ON v.value = a.value
    UNION ALL
    SELECT 'changes', c.msg_offset, c.arrival_ts, c.value, coalesce(o.ok, false)
    FROM db_changes c LEFT JOIN change_ok o ON o.value = c.value
),
flagged AS (
    SELECT *, CAST(arrival_ts AT TIME ZONE 'UTC' AS DATE) AS dt,
        value IS NOT NULL AND msg_offset > min(msg_offset) OVER (PARTITION BY topic, value) AS repeat
    FROM msgs
)
SELECT topic, dt, count(*) AS messages, count(*) FILTER (WHERE value IS NULL) AS null_values,
    count(*) FILTER (WHERE NOT good) AS invalid, count(*) FILTER (WHERE repeat) AS repeats
FROM flagged GROUP BY topic, dt
