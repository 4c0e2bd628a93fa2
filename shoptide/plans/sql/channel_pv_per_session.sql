SELECT ch, CASE WHEN sum(sv_ct) = 0 THEN NULL ELSE CAST(sum(pv_ct) AS DOUBLE) / CAST(sum(sv_ct) AS DOUBLE) END AS pv_per_session
FROM channel_window_summary_rows
WHERE dt = (SELECT max(dt) FROM channel_window_summary_rows)
GROUP BY ch ORDER BY pv_per_session DESC NULLS LAST, ch NULLS FIRST
