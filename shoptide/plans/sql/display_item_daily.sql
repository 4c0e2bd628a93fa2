WITH a AS (
    SELECT p.day AS dt, p.mid, json_extract_string(e.value, '$.item') AS item,
        json_extract_string(e.value, '$.display_type') AS display_type
    FROM log_pages p, json_each(json_extract(p.j, '$.displays')) AS e
    WHERE json_type(p.j, '$.displays') = 'ARRAY'
)
SELECT dt, item, display_type, count(*) AS displays, count(DISTINCT mid) AS devices
FROM a GROUP BY dt, item, display_type
