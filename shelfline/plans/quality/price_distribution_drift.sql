WITH staged AS (SELECT dt, category, price FROM staged_products WHERE isfinite(price)),
baseline AS (
    SELECT category, price FROM warehouse_products
    WHERE isfinite(price) AND dt = (SELECT max(dt) FROM warehouse_products)
),
samples AS (
    SELECT *, 1 AS s, 0 AS b FROM staged
    UNION ALL
    SELECT dt, category, price, 0, 1
    FROM (SELECT DISTINCT dt, category FROM staged) JOIN baseline USING (category)
),
gaps AS (
    SELECT *, abs(sum(s) OVER up_to / sum(s) OVER whole
                  - sum(b) OVER up_to / nullif(sum(b) OVER whole, 0)) AS gap
    FROM samples
    WINDOW whole AS (PARTITION BY dt, category), up_to AS (PARTITION BY dt, category ORDER BY price)
)
SELECT dt, category, sum(s)::BIGINT AS n_rows, sum(b)::BIGINT AS n_baseline, max(gap) AS distance
FROM gaps
GROUP BY dt, category
