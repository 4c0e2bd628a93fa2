SELECT ch, CAST(sum(sv_ct) AS BIGINT) AS sv_ct
FROM channel_window_summary_rows
WHERE dt = (SELECT max(dt) FROM channel_window_summary_rows)
GROUP BY ch ORDER BY sv_ct DESC, ch NULLS FIRST
