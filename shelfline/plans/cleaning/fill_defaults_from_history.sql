WITH kept AS {{warehouse_products > daily_rows}}
SELECT k.dt, k.id,
       coalesce(b.brand, k.brand) AS brand, coalesce(c.category, k.category) AS category,
       nullif(b.dt, k.dt) AS brand_from_dt, nullif(c.dt, k.dt) AS category_from_dt
FROM kept AS k
ASOF LEFT JOIN (FROM kept WHERE brand <> 'Unknown') AS b ON k.id = b.id AND k.dt >= b.dt
ASOF LEFT JOIN (FROM kept WHERE category <> 'misc') AS c ON k.id = c.id AND k.dt >= c.dt
WHERE k.brand = 'Unknown' OR k.category = 'misc'
