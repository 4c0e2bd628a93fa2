SELECT uid, dt, msg_offset, ts,
    CASE WHEN lag(dt) OVER (PARTITION BY uid ORDER BY dt) IS NOT NULL
          AND dt - lag(dt) OVER (PARTITION BY uid ORDER BY dt) >= 8 THEN 1 ELSE 0 END AS back
FROM (
    SELECT uid, day AS dt, msg_offset, ts,
        row_number() OVER (PARTITION BY uid, day ORDER BY ts_ms, msg_offset) AS rn
    FROM log_pages WHERE is_entry AND uid IS NOT NULL
) WHERE rn = 1
