WITH searches AS (
    SELECT p.msg_offset, EXISTS (
        SELECT 1 FROM order_placed_facts_rows o
        WHERE o.user_id = p.uid AND epoch_ms(o.order_create_time) BETWEEN p.ts_ms AND p.ts_ms + 86400000
    ) AS ordered
    FROM log_pages p
    WHERE p.item IS NOT NULL AND p.last_page_id = 'search' AND p.item_type = 'keyword' AND p.uid IS NOT NULL
)
SELECT CAST(t.ts AS DATE) AS dt, t.keyword, count(*) AS searches,
    count(*) FILTER (WHERE coalesce(s.ordered, false)) AS ordered_searches,
    (count(*) FILTER (WHERE coalesce(s.ordered, false)))::DOUBLE / count(*)::DOUBLE AS conversion
FROM (SELECT DISTINCT msg_offset, ts, keyword FROM search_keyword_tokens_rows) t LEFT JOIN searches s USING (msg_offset)
GROUP BY 1, 2
