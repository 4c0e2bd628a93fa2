WITH searches AS (
    SELECT p.msg_offset, EXISTS (
        SELECT 1 FROM cart_add_facts_rows c
        WHERE c.user_id = p.uid AND epoch_ms(c.add_time) BETWEEN p.ts_ms AND p.ts_ms + 3600000
    ) AS carted
    FROM log_pages p
    WHERE p.item IS NOT NULL AND p.last_page_id = 'search' AND p.item_type = 'keyword' AND p.uid IS NOT NULL
)
SELECT CAST(t.ts AS DATE) AS dt, t.keyword, count(*) AS searches,
    count(*) FILTER (WHERE coalesce(s.carted, false)) AS carted_searches,
    (count(*) FILTER (WHERE coalesce(s.carted, false)))::DOUBLE / count(*)::DOUBLE AS cart_rate
FROM (SELECT DISTINCT msg_offset, ts, keyword FROM search_keyword_tokens_rows) t LEFT JOIN searches s USING (msg_offset)
GROUP BY 1, 2
