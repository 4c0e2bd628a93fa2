WITH marked AS (
    SELECT *, sum(CAST(is_entry AS INTEGER)) OVER (PARTITION BY mid ORDER BY ts_ms, msg_offset) AS session_no
    FROM log_pages
),
visits AS (
    SELECT mid, session_no,
        CAST(epoch_ms(arg_min(ts_ms, (ts_ms, msg_offset))) AS DATE) AS dt,
        bool_or(page_id = 'good_detail') AS d, bool_or(page_id = 'cart') AS c,
        bool_or(page_id = 'trade') AS t, bool_or(page_id = 'payment') AS p
    FROM marked WHERE session_no > 0 GROUP BY mid, session_no
)
SELECT dt, count(*) AS sessions,
    count(*) FILTER (WHERE d) AS good_detail_sessions, count(*) FILTER (WHERE c) AS cart_sessions,
    count(*) FILTER (WHERE t) AS trade_sessions, count(*) FILTER (WHERE p) AS payment_sessions,
    (count(*) FILTER (WHERE p))::DOUBLE / count(*)::DOUBLE AS payment_rate
FROM visits GROUP BY dt
