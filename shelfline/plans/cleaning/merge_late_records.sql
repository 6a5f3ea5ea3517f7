WITH punctual AS (SELECT * FROM raw_products WHERE landed_at::DATE <= dt::DATE)
SELECT coalesce(o.dt, n.dt) AS dt, coalesce(o.id, n.id) AS id,
       CASE WHEN o.dt IS NULL THEN 'added' WHEN n.dt IS NULL THEN 'removed'
            ELSE 'changed' END AS change_kind,
       o.price AS old_price, o.stock AS old_stock, n.price AS new_price, n.stock AS new_stock
FROM {{punctual > clean_records}} AS o
FULL JOIN {{raw_products > clean_records}} AS n ON o.dt = n.dt AND o.id IS NOT DISTINCT FROM n.id
WHERE o.price IS DISTINCT FROM n.price OR o.stock IS DISTINCT FROM n.stock
