SELECT dt, raw.id, created_at FROM {{raw_products > read_values}}
