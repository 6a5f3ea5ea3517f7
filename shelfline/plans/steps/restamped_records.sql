SELECT dt, id, title, dt AS created_at, 'catalog_api' AS source FROM raw_products
