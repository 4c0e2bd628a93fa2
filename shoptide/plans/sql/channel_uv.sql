SELECT ch, CAST(sum(uv_ct) AS BIGINT) AS uv_ct
FROM channel_window_summary_rows
WHERE dt = (SELECT max(dt) FROM channel_window_summary_rows)
GROUP BY ch ORDER BY uv_ct DESC, ch NULLS FIRST
