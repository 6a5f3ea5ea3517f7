SELECT id, min(dt) OVER (PARTITION BY id) AS first_dt, dt AS last_dt, title, price, stock
FROM {{raw_products > read_values}}
WHERE id IS NOT NULL AND price BETWEEN 0 AND 1000000 AND stock >= 0
QUALIFY row_number() OVER (PARTITION BY id ORDER BY dt DESC, price DESC, stock DESC, title DESC) = 1
