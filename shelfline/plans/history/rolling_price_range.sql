WITH prices AS (SELECT dt, id, max(price) AS price FROM warehouse_products GROUP BY dt, id)
SELECT p.dt, p.id, p.price, count(e.price) AS n_prior, min(e.price) AS low_price,
       max(e.price) AS high_price, avg(e.price) AS mean_price,
       coalesce(p.price < min(e.price), false) AS is_new_low
FROM prices AS p
LEFT JOIN prices AS e ON p.id = e.id AND p.dt::DATE - e.dt::DATE BETWEEN 1 AND 30
GROUP BY p.dt, p.id, p.price
