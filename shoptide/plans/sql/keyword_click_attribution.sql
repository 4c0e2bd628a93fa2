WITH followed AS (
    SELECT msg_offset, lead(page_id) OVER w = 'good_detail' AND lead(last_page_id) OVER w = 'good_list' AS clicked
    FROM log_pages WINDOW w AS (PARTITION BY mid ORDER BY ts_ms, msg_offset)
)
SELECT CAST(t.ts AS DATE) AS dt, t.keyword, count(*) AS searches, count(*) FILTER (WHERE f.clicked) AS clicks
FROM (SELECT DISTINCT msg_offset, ts, keyword FROM search_keyword_tokens_rows) t JOIN followed f USING (msg_offset)
GROUP BY 1, 2
