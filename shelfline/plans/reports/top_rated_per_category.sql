SELECT dt, category,
       row_number() OVER (PARTITION BY dt, category ORDER BY rating DESC, price, id)::INT AS place,
       id, title, rating, price
FROM {{warehouse_products > daily_rows}}
WHERE stock > 0 AND rating BETWEEN 0 AND 5
QUALIFY place <= 10
