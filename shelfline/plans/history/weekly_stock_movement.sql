WITH kept AS {{warehouse_products > daily_rows}}
SELECT date_trunc('week', k.dt::DATE)::DATE AS week_start, k.category, count(*) AS n_steps,
       sum(greatest(e.stock - k.stock, 0))::BIGINT AS units_out,
       sum(greatest(k.stock - e.stock, 0))::BIGINT AS units_in,
       count(*) FILTER (k.stock > e.stock) AS n_restocks,
       sum(greatest(e.stock - k.stock, 0) * e.price) AS value_out
FROM kept AS k ASOF JOIN kept AS e ON k.id = e.id AND k.dt > e.dt
GROUP BY ALL
