WITH kept AS (
    SELECT *, dense_rank() OVER (PARTITION BY category ORDER BY dt) AS day_no
    FROM {{warehouse_products > daily_rows}}
),
ratios AS (
    SELECT n.dt, n.category, count(o.id) AS n_matched,
           coalesce(exp(avg(ln(n.price / o.price))), 1) AS day_ratio
    FROM kept AS n
    LEFT JOIN kept AS o ON n.id = o.id AND n.category = o.category AND n.day_no = o.day_no + 1
                       AND n.price > 0 AND o.price > 0
    GROUP BY n.dt, n.category
)
SELECT *, 100 * product(day_ratio) OVER (PARTITION BY category ORDER BY dt) AS price_index
FROM ratios
