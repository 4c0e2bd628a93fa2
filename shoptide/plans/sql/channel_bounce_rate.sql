SELECT ch, CASE WHEN sum(sv_ct) = 0 THEN NULL ELSE CAST(sum(uj_ct) AS DOUBLE) / CAST(sum(sv_ct) AS DOUBLE) END AS uj_rate
FROM channel_window_summary_rows
WHERE dt = (SELECT max(dt) FROM channel_window_summary_rows)
GROUP BY ch ORDER BY uj_rate DESC NULLS LAST, ch NULLS FIRST
