WITH verdicts AS (SELECT dt, day_passes FROM {{staged_products > day_quality}}),
passing AS (FROM verdicts WHERE day_passes),
loaded AS (
    FROM warehouse_products ANTI JOIN passing USING (dt)
    UNION ALL BY NAME
    FROM staged_products SEMI JOIN passing USING (dt)
)
SELECT dt,
       CASE WHEN day_passes IS NULL THEN 'untouched' WHEN NOT day_passes THEN 'rejected'
            WHEN was_there THEN 'replaced' ELSE 'loaded' END AS outcome,
       count(id) AS n_rows, count(DISTINCT id) AS n_ids,
       coalesce(sum(stock), 0)::BIGINT AS total_stock, coalesce(sum(price), 0) AS total_price
FROM verdicts
FULL JOIN (SELECT DISTINCT dt, true AS was_there FROM warehouse_products) USING (dt)
LEFT JOIN loaded USING (dt)
GROUP BY ALL
