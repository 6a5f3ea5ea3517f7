WITH kept AS {{warehouse_products > daily_rows}},
spans AS (SELECT id, min(dt) AS first_dt, max(dt) AS last_dt FROM kept GROUP BY id)
SELECT s.id, d.dt, k.dt AS as_of_dt, (d.dt::DATE - k.dt::DATE)::INT AS age_days, price, stock
FROM spans AS s
JOIN {{kept > calendar_days}} AS d ON d.dt BETWEEN first_dt AND last_dt
ASOF JOIN kept AS k ON s.id = k.id AND d.dt >= k.dt
