SELECT CAST(hour(stt) AS INTEGER) AS hr, CAST(sum(uv_ct) AS BIGINT) AS uv_ct, CAST(sum(pv_ct) AS BIGINT) AS pv_ct,
    CAST(coalesce(sum(CASE WHEN is_new = '1' THEN uv_ct ELSE 0 END), 0) AS BIGINT) AS new_uv_ct
FROM channel_window_summary_rows
WHERE dt = (SELECT max(dt) FROM channel_window_summary_rows)
GROUP BY 1 ORDER BY 1
