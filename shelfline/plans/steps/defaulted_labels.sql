SELECT dt, id, coalesce(category, 'misc') AS category, coalesce(brand, 'Unknown') AS brand
FROM raw_products
