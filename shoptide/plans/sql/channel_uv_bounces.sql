SELECT ch, CAST(sum(uv_ct) AS BIGINT) AS uv, CAST(sum(uj_ct) AS BIGINT) AS uj
FROM channel_window_summary_rows
WHERE dt = (SELECT max(dt) FROM channel_window_summary_rows)
GROUP BY ch
