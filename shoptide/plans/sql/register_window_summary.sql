WITH stamped AS (SELECT *, epoch_ms(epoch_ms(register_ts) - (((epoch_ms(register_ts) % 10000) + 10000) % 10000)) AS stt
                 FROM user_register_facts_rows WHERE register_ts IS NOT NULL)
SELECT stt, stt + INTERVAL 10 SECOND AS edt, CAST(stt AS DATE) AS dt, count(*) AS register_ct
FROM stamped GROUP BY stt
