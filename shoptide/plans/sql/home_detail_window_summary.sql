WITH firsts AS (
    SELECT page_id, ts FROM (
        SELECT page_id, ts, row_number() OVER (PARTITION BY mid, page_id, day ORDER BY ts_ms, msg_offset) AS rn
        FROM log_pages WHERE page_id IN ('home', 'good_detail')
    ) WHERE rn = 1
),
stamped AS (SELECT *, epoch_ms(epoch_ms(ts) - (((epoch_ms(ts) % 10000) + 10000) % 10000)) AS stt FROM firsts)
SELECT stt, stt + INTERVAL 10 SECOND AS edt, CAST(stt AS DATE) AS dt,
    count(*) FILTER (WHERE page_id = 'home') AS home_uv_ct,
    count(*) FILTER (WHERE page_id = 'good_detail') AS good_detail_uv_ct
FROM stamped GROUP BY stt
