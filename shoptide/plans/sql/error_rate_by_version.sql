SELECT day AS dt, vc, count(*) AS records, count(*) FILTER (WHERE has_err) AS errors,
    (count(*) FILTER (WHERE has_err))::DOUBLE / count(*)::DOUBLE AS error_rate,
    count(DISTINCT CASE WHEN has_err THEN json_extract_string(j, '$.err.error_code') END) AS distinct_error_codes
FROM log_records GROUP BY day, vc
