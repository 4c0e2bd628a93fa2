SELECT keyword,
    CAST(sum(keyword_count * CASE source WHEN 'SEARCH' THEN 10 WHEN 'ORDER' THEN 5 WHEN 'CART' THEN 2
                                         WHEN 'CLICK' THEN 1 ELSE 0 END) AS BIGINT) AS keyword_score
FROM keyword_window_summary_rows
WHERE dt = (SELECT max(dt) FROM keyword_window_summary_rows)
GROUP BY keyword ORDER BY keyword_score DESC, keyword
