WITH rows AS (
    SELECT ts, vc, ch, ar, is_new, 1 AS pv, CAST(is_entry AS INTEGER) AS sv, coalesce(during_time, 0) AS dur,
        0 AS uv, 0 AS uj
    FROM log_pages
    UNION ALL SELECT ts, vc, ch, ar, is_new, 0, 0, 0, 1, 0 FROM unique_visitor_detail_rows
    UNION ALL SELECT ts, vc, ch, ar, is_new, 0, 0, 0, 0, 1 FROM bounce_detail_rows
),
stamped AS (SELECT *, epoch_ms(epoch_ms(ts) - (((epoch_ms(ts) % 10000) + 10000) % 10000)) AS stt FROM rows)
SELECT stt, stt + INTERVAL 10 SECOND AS edt, CAST(stt AS DATE) AS dt, vc, ch, ar, is_new,
    CAST(sum(uv) AS BIGINT) AS uv_ct, CAST(sum(sv) AS BIGINT) AS sv_ct, CAST(sum(pv) AS BIGINT) AS pv_ct,
    CAST(sum(dur) AS BIGINT) AS dur_sum, CAST(sum(uj) AS BIGINT) AS uj_ct
FROM stamped GROUP BY stt, vc, ch, ar, is_new
