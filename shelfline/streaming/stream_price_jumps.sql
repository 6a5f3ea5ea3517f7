WITH prices AS (SELECT dt, id, max(price) AS price FROM warehouse_products GROUP BY dt, id)
SELECT p.dt, p.id, e.dt AS prev_dt, e.price AS prev_price, p.price,
       if(p.price > e.price, 'up', 'down') AS direction
FROM prices AS p ASOF JOIN prices AS e ON p.id = e.id AND p.dt > e.dt
WHERE p.price <> e.price AND (p.price >= 2 * e.price OR p.price <= e.price / 2)
