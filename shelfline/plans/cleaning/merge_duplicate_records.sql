SELECT * REPLACE (coalesce(category, 'misc') AS category, coalesce(brand, 'Unknown') AS brand)
FROM (
    SELECT dt, id,
           last(title ORDER BY landed_at, title) FILTER (title IS NOT NULL) AS title,
           last(category ORDER BY landed_at, category) FILTER (category IS NOT NULL) AS category,
           last(brand ORDER BY landed_at, brand) FILTER (brand IS NOT NULL) AS brand,
           last(price ORDER BY landed_at, price) FILTER (price BETWEEN 0 AND 1000000) AS price,
           last(stock ORDER BY landed_at, stock) FILTER (stock >= 0) AS stock,
           count(*) AS n_copies
    FROM {{raw_products > read_values}}
    GROUP BY dt, id
)
WHERE id IS NOT NULL AND price IS NOT NULL AND stock IS NOT NULL
