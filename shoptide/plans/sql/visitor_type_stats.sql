WITH s AS (
    SELECT is_new, CAST(sum(uv_ct) AS BIGINT) AS uv_ct, CAST(sum(pv_ct) AS BIGINT) AS pv_ct,
        CAST(sum(sv_ct) AS BIGINT) AS sv_ct, CAST(sum(uj_ct) AS BIGINT) AS uj_ct, CAST(sum(dur_sum) AS BIGINT) AS dur_sum
    FROM channel_window_summary_rows
    WHERE dt = (SELECT max(dt) FROM channel_window_summary_rows)
    GROUP BY is_new
)
SELECT *,
    CASE WHEN sv_ct = 0 THEN 0.0 ELSE uj_ct::DOUBLE / sv_ct::DOUBLE END AS uj_rate,
    CASE WHEN sv_ct = 0 THEN 0.0 ELSE dur_sum::DOUBLE / sv_ct::DOUBLE / 1000.0 END AS avg_dur_sum,
    CASE WHEN sv_ct = 0 THEN 0.0 ELSE pv_ct::DOUBLE / sv_ct::DOUBLE END AS avg_pv_ct
FROM s
