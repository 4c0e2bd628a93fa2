WITH tokens AS (SELECT * FROM search_keyword_tokens_rows),
w AS (SELECT epoch_ms(epoch_ms(ts) - (((epoch_ms(ts) % 10000) + 10000) % 10000)) AS stt, keyword FROM tokens)
SELECT stt, stt + INTERVAL 10 SECOND AS edt, CAST(stt AS DATE) AS dt, 'SEARCH' AS source, keyword,
    count(*) AS keyword_count
FROM w GROUP BY stt, keyword
