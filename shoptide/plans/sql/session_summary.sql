WITH marked AS (
    SELECT *, sum(CAST(is_entry AS INTEGER)) OVER (PARTITION BY mid ORDER BY ts_ms, msg_offset) AS session_no
    FROM log_pages
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY mid, session_no ORDER BY ts_ms, msg_offset) AS pos
    FROM marked WHERE session_no > 0
)
SELECT mid,
    max(msg_offset) FILTER (WHERE pos = 1) AS session_offset,
    max(ts) FILTER (WHERE pos = 1) AS start_ts,
    max(ts) AS end_ts,
    count(*) AS pages,
    CAST(sum(coalesce(during_time, 0)) AS BIGINT) AS dur_sum,
    max(page_id) FILTER (WHERE pos = 1) AS first_page,
    arg_max(page_id, (ts_ms, msg_offset)) AS last_page,
    arg_min(uid, (ts_ms, msg_offset)) FILTER (WHERE uid IS NOT NULL) AS uid
FROM numbered GROUP BY mid, session_no
