WITH stamped AS (SELECT *, epoch_ms(epoch_ms(ts) - (((epoch_ms(ts) % 10000) + 10000) % 10000)) AS stt FROM login_detail_rows)
SELECT stt, stt + INTERVAL 10 SECOND AS edt, CAST(stt AS DATE) AS dt,
    CAST(sum(back) AS BIGINT) AS back_ct, count(*) AS uu_ct
FROM stamped GROUP BY stt
