SELECT id, title, coalesce(category, 'misc') AS category, coalesce(brand, 'Unknown') AS brand,
       price, rating, stock, tags, warrantyinformation, shippinginformation,
       weight, width, height, depth, created_at, source, dt,
       price <= 1000000 AS is_price_reasonable
FROM {{read_values}}
