WITH kept AS {{warehouse_products > daily_rows}}
SELECT k.id, min(k.dt) AS start_dt, max(k.dt) AS end_dt, count(*) AS n_snapshots,
       (end_dt::DATE - start_dt::DATE + 1)::INT AS n_days,
       r.dt AS restock_dt, r.stock AS restock_units
FROM (FROM kept WHERE stock = 0) AS k
ASOF LEFT JOIN (FROM kept WHERE stock <> 0) AS r ON k.id = r.id AND k.dt < r.dt
GROUP BY k.id, r.dt, r.stock
