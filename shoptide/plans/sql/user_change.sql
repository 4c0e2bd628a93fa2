WITH d AS (SELECT max(dt) AS day FROM user_login_window_summary_rows)
SELECT 'backCt' AS type, CAST(coalesce(sum(back_ct), 0) AS BIGINT) AS user_ct FROM user_login_window_summary_rows WHERE dt = (SELECT day FROM d)
UNION ALL SELECT 'activeUserCt', CAST(coalesce(sum(uu_ct), 0) AS BIGINT) FROM user_login_window_summary_rows WHERE dt = (SELECT day FROM d)
UNION ALL SELECT 'newUserCt', CAST(coalesce(sum(register_ct), 0) AS BIGINT) FROM register_window_summary_rows WHERE dt = (SELECT day FROM d)
