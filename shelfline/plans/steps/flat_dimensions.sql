SELECT dt, raw.id, width, height, depth FROM {{raw_products > read_values}}
