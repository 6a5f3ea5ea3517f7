WITH kept AS {{warehouse_products > daily_rows}},
days AS (
    SELECT dt AS day, lag(dt) OVER (ORDER BY dt) AS prev_dt FROM (SELECT DISTINCT dt FROM kept)
),
n AS (FROM days JOIN kept ON dt = day),
o AS (FROM days JOIN kept ON dt = prev_dt)
SELECT day AS dt, id, coalesce(n.prev_dt, o.prev_dt) AS prev_dt,
       CASE WHEN o.dt IS NULL THEN 'insert' WHEN n.dt IS NULL THEN 'delete'
            ELSE 'update' END AS change_kind,
       CASE WHEN change_kind = 'update' THEN concat_ws(',',
           if(o.brand IS DISTINCT FROM n.brand, 'brand', NULL),
           if(o.category IS DISTINCT FROM n.category, 'category', NULL),
           if(o.price IS DISTINCT FROM n.price, 'price', NULL),
           if(o.rating IS DISTINCT FROM n.rating, 'rating', NULL),
           if(o.stock IS DISTINCT FROM n.stock, 'stock', NULL),
           if(o.title IS DISTINCT FROM n.title, 'title', NULL)
       ) END AS changed_fields,
       o.price AS old_price, n.price AS new_price, o.stock AS old_stock, n.stock AS new_stock
FROM n FULL JOIN o USING (day, id)
WHERE changed_fields IS DISTINCT FROM ''
