SELECT dt, id, title, category, brand, price, stock, is_price_reasonable FROM {{clean_lines}}
