WITH pattern AS (
    SELECT '(?:' || coalesce(string_agg(word, '|' ORDER BY length(word) DESC, word) || '|', '')
        || '\p{Han}|(?:[^\P{L}\p{Han}]|\p{N})+)' AS pat
    FROM search_words
),
texts AS (
    SELECT p.msg_offset, p.ts, regexp_extract_all(lower(p.item), pattern.pat) AS toks
    FROM log_pages p, pattern
    WHERE p.item IS NOT NULL AND p.last_page_id = 'search' AND p.item_type = 'keyword'
)
SELECT msg_offset, CAST(pos - 1 AS INTEGER) AS position, toks[pos] AS keyword, ts
FROM texts, range(1, len(toks) + 1) AS t(pos)
