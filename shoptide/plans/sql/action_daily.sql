WITH a AS (
    SELECT p.day AS dt, p.mid, json_extract_string(e.value, '$.action_id') AS action_id,
        json_extract_string(e.value, '$.item') AS item
    FROM log_pages p, json_each(json_extract(p.j, '$.actions')) AS e
    WHERE json_type(p.j, '$.actions') = 'ARRAY'
)
SELECT dt, action_id, count(*) AS actions, count(DISTINCT mid) AS devices, count(DISTINCT item) AS items
FROM a GROUP BY dt, action_id
