WITH chosen AS (
    SELECT DISTINCT user_id::VARCHAR AS user_id, sku_id::VARCHAR AS sku_id FROM (
        SELECT user_id, sku_id FROM cart_add_facts_rows
        UNION ALL SELECT user_id, sku_id FROM favor_add_facts_rows
        UNION ALL SELECT user_id, sku_id FROM order_placed_facts_rows)
    WHERE user_id IS NOT NULL AND sku_id IS NOT NULL
),
users AS (SELECT sku_id, count(*) AS n FROM chosen GROUP BY sku_id),
alike AS (
    SELECT a.sku_id, b.sku_id AS other, count(*) / sqrt(any_value(x.n)::DOUBLE * any_value(y.n)) AS likeness
    FROM chosen a JOIN chosen b ON a.user_id = b.user_id AND a.sku_id <> b.sku_id
    JOIN users x ON x.sku_id = a.sku_id JOIN users y ON y.sku_id = b.sku_id GROUP BY 1, 2
),
scores AS (
    SELECT user_id, other AS sku_id, sum(likeness) AS score FROM chosen JOIN alike USING (sku_id)
    WHERE (user_id, other) NOT IN (SELECT (user_id, sku_id) FROM chosen) GROUP BY 1, 2
)
SELECT user_id, (row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, sku_id))::INT AS rank, sku_id, score
FROM scores QUALIFY rank <= 10
