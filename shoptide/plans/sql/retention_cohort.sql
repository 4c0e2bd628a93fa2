WITH c AS (SELECT uid, min(dt) AS cohort_dt FROM login_detail_rows GROUP BY uid),
sizes AS (SELECT cohort_dt, count(*) AS cohort_users FROM c GROUP BY cohort_dt),
seen AS (
    SELECT c.cohort_dt, CAST(l.dt - c.cohort_dt AS INTEGER) AS day_n, count(DISTINCT l.uid) AS retained
    FROM login_detail_rows l JOIN c USING (uid)
    WHERE l.dt - c.cohort_dt BETWEEN 0 AND 14 GROUP BY 1, 2
)
SELECT s.cohort_dt, CAST(n.day_n AS INTEGER) AS day_n, s.cohort_users, coalesce(seen.retained, 0) AS retained,
    coalesce(seen.retained, 0)::DOUBLE / s.cohort_users::DOUBLE AS rate
FROM sizes s CROSS JOIN range(15) AS n(day_n)
LEFT JOIN seen ON seen.cohort_dt = s.cohort_dt AND seen.day_n = n.day_n
