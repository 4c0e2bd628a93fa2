SELECT day AS dt, last_page_id, page_id, count(*) AS transitions, count(DISTINCT mid) AS devices
FROM log_pages GROUP BY day, last_page_id, page_id
