SELECT day AS dt, ch, vc, count(*) AS starts, count(DISTINCT mid) AS devices,
    count(*) FILTER (WHERE has_err) AS failed,
    avg(TRY_CAST(json_extract_string(j, '$.start.loading_time') AS BIGINT)::DOUBLE) AS avg_loading_ms
FROM log_records WHERE kind = 'start'
GROUP BY day, ch, vc
