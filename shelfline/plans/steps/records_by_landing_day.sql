SELECT strftime(landed_at, '%Y-%m-%d') AS dt, id, dt AS batch_dt FROM raw_products
