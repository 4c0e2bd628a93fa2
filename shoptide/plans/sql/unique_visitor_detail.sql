SELECT msg_offset, mid, uid, day AS dt, ts, page_id, ch, vc, ar, is_new
FROM (
    SELECT *, row_number() OVER (PARTITION BY mid, day ORDER BY ts_ms, msg_offset) AS rn
    FROM log_pages WHERE is_entry
) WHERE rn = 1
