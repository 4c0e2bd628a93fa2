SELECT msg_offset, mid, ts, ch, vc, ar, is_new
FROM (
    SELECT *,
        lead(ts_ms) OVER w AS next_ms,
        lead(is_entry) OVER w AS next_entry
    FROM log_pages
    WINDOW w AS (PARTITION BY mid ORDER BY ts_ms, msg_offset)
) WHERE is_entry AND (next_ms IS NULL OR next_entry OR next_ms >= ts_ms + 10000)
