SELECT dt, id, price, rating, stock, weight FROM {{raw_products > read_values}}
