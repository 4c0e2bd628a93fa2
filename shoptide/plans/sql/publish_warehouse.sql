-- Rows of every table that publishing stores: logs, facts and dimensions in one row
-- each, summaries by day.
SELECT 'log' AS layer, 'log_' || kind AS table_name, NULL::DATE AS dt, count(*) AS rows FROM log_records GROUP BY kind
UNION ALL SELECT 'log', 'log_dirty', NULL, count(*) FROM log_checked WHERE NOT valid
UNION ALL SELECT 'log', 'log_error', NULL, count(*) FROM log_records WHERE has_err
UNION ALL SELECT 'log', 'log_display', NULL, CAST(coalesce(sum(json_array_length(j, '$.displays')), 0) AS BIGINT) FROM log_pages
UNION ALL SELECT 'log', 'log_action', NULL, CAST(coalesce(sum(json_array_length(j, '$.actions')), 0) AS BIGINT) FROM log_pages
UNION ALL SELECT 'fact', 'unique_visitor_detail', NULL, count(*) FROM unique_visitor_detail_rows
UNION ALL SELECT 'fact', 'bounce_detail', NULL, count(*) FROM bounce_detail_rows
UNION ALL SELECT 'fact', 'cart_add_facts', NULL, count(*) FROM cart_add_facts_rows
UNION ALL SELECT 'fact', 'order_placed_facts', NULL, count(*) FROM order_placed_facts_rows
UNION ALL SELECT 'fact', 'order_cancel_facts', NULL, count(*) FROM order_cancel_facts_rows
UNION ALL SELECT 'fact', 'payment_success_facts', NULL, count(*) FROM payment_success_facts_rows
UNION ALL SELECT 'fact', 'order_wide_facts', NULL, count(*) FROM layer_order_wide_rows
UNION ALL SELECT 'fact', 'refund_facts', NULL, count(*) FROM refund_facts_rows
UNION ALL SELECT 'fact', 'coupon_get_facts', NULL, count(*) FROM coupon_get_facts_rows
UNION ALL SELECT 'fact', 'coupon_order_facts', NULL, count(*) FROM coupon_order_facts_rows
UNION ALL SELECT 'fact', 'coupon_pay_facts', NULL, count(*) FROM coupon_pay_facts_rows
UNION ALL SELECT 'fact', 'favor_add_facts', NULL, count(*) FROM favor_add_facts_rows
UNION ALL SELECT 'fact', 'comment_facts', NULL, count(*) FROM comment_facts_rows
UNION ALL SELECT 'fact', 'user_register_facts', NULL, count(*) FROM user_register_facts_rows
UNION ALL SELECT 'dimension', sink_table, NULL, count(DISTINCT pk)
FROM (SELECT DISTINCT after.sink_table AS sink_table FROM table_rules WHERE after.sink_table IS NOT NULL)
LEFT JOIN dim_sync_rows USING (sink_table) GROUP BY sink_table
UNION ALL SELECT 'summary', 'keyword_window_summary', dt, count(*) FROM keyword_window_summary_rows GROUP BY dt
UNION ALL SELECT 'summary', 'channel_window_summary', dt, count(*) FROM channel_window_summary_rows GROUP BY dt
UNION ALL SELECT 'summary', 'home_detail_window_summary', dt, count(*) FROM home_detail_window_summary_rows GROUP BY dt
UNION ALL SELECT 'summary', 'user_login_window_summary', dt, count(*) FROM user_login_window_summary_rows GROUP BY dt
UNION ALL SELECT 'summary', 'register_window_summary', dt, count(*) FROM register_window_summary_rows GROUP BY dt
UNION ALL SELECT 'summary', 'cart_add_uu_window_summary', dt, count(*) FROM cart_add_uu_window_summary_rows GROUP BY dt
UNION ALL SELECT 'summary', 'payment_window_summary', dt, count(*) FROM payment_window_summary_rows GROUP BY dt
UNION ALL SELECT 'summary', 'order_window_summary', dt, count(*) FROM order_window_summary_rows GROUP BY dt
UNION ALL SELECT 'summary', 'province_order_window_summary', dt, count(*) FROM province_order_window_summary_rows GROUP BY dt
UNION ALL SELECT 'summary', 'spu_order_window_summary', dt, count(*) FROM spu_order_window_summary_rows GROUP BY dt
UNION ALL SELECT 'summary', 'refund_window_summary', dt, count(*) FROM refund_window_summary_rows GROUP BY dt
