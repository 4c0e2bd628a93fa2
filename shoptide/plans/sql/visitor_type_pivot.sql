WITH s AS (
    SELECT CASE WHEN is_new = '1' THEN 'new' ELSE 'old' END AS cls,
        sum(uv_ct) AS uv_ct, sum(pv_ct) AS pv_ct, sum(sv_ct) AS sv_ct, sum(uj_ct) AS uj_ct, sum(dur_sum) AS dur_sum
    FROM channel_window_summary_rows
    WHERE dt = (SELECT max(dt) FROM channel_window_summary_rows)
    GROUP BY 1
),
r AS (
    SELECT cls, uv_ct::DOUBLE AS uv_ct, pv_ct::DOUBLE AS pv_ct,
        CASE WHEN sv_ct = 0 THEN 0.0 ELSE uj_ct::DOUBLE / sv_ct END AS uj_rate,
        CASE WHEN sv_ct = 0 THEN 0.0 ELSE dur_sum::DOUBLE / sv_ct / 1000.0 END AS avg_dur_sum,
        CASE WHEN sv_ct = 0 THEN 0.0 ELSE pv_ct::DOUBLE / sv_ct END AS avg_pv_ct
    FROM s
),
long AS (UNPIVOT r ON uv_ct, pv_ct, uj_rate, avg_dur_sum, avg_pv_ct INTO NAME type VALUE v),
types AS (SELECT * FROM (VALUES ('uv_ct', 1), ('pv_ct', 2), ('uj_rate', 3), ('avg_dur_sum', 4), ('avg_pv_ct', 5)) t(type, o))
SELECT t.type,
    coalesce(max(l.v) FILTER (WHERE l.cls = 'new'), 0.0) AS new,
    coalesce(max(l.v) FILTER (WHERE l.cls = 'old'), 0.0) AS old
FROM types t LEFT JOIN long l USING (type)
GROUP BY t.type, t.o ORDER BY t.o
