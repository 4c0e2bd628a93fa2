SELECT dt, CAST(rank AS INTEGER) AS rank, keyword, searches FROM (
    SELECT dt, keyword, searches, row_number() OVER (PARTITION BY dt ORDER BY searches DESC, keyword) AS rank
    FROM (SELECT CAST(ts AS DATE) AS dt, keyword, count(*) AS searches FROM search_keyword_tokens_rows GROUP BY 1, 2)
) WHERE rank <= 10
