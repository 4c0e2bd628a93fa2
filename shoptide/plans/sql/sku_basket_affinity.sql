WITH items AS (
    SELECT DISTINCT order_id, sku_id FROM order_placed_facts_rows WHERE order_id IS NOT NULL AND sku_id IS NOT NULL
),
alone AS (SELECT sku_id, count(*) AS n FROM items GROUP BY sku_id),
pairs AS (
    SELECT a.sku_id AS sku_a, b.sku_id AS sku_b, count(*) AS n
    FROM items a JOIN items b ON a.order_id = b.order_id AND a.sku_id < b.sku_id GROUP BY 1, 2
)
SELECT sku_a, sku_b, p.n AS baskets_ab, a.n AS baskets_a, b.n AS baskets_b,
    p.n::DOUBLE / a.n AS confidence_ab, p.n::DOUBLE / b.n AS confidence_ba,
    p.n::DOUBLE * (SELECT count(DISTINCT order_id) FROM items) / (a.n * b.n) AS lift
FROM pairs p JOIN alone a ON a.sku_id = sku_a JOIN alone b ON b.sku_id = sku_b
