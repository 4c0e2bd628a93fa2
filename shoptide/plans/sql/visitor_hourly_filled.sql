SELECT lpad(CAST(h.hr AS VARCHAR), 2, '0') AS hr, coalesce(v.uv_ct, 0) AS uv_ct, coalesce(v.pv_ct, 0) AS pv_ct,
    coalesce(v.new_uv_ct, 0) AS new_uv_ct
FROM range(24) AS h(hr)
LEFT JOIN visitor_hourly_rows v ON v.hr = h.hr
WHERE EXISTS (SELECT 1 FROM visitor_hourly_rows)
ORDER BY 1
