WITH volumes AS (
    SELECT dt, count(id) AS n_rows, count(DISTINCT id) AS n_ids
    FROM {{warehouse_products > calendar_days}} LEFT JOIN warehouse_products USING (dt)
    GROUP BY dt
),
compared AS (
    SELECT *, (
        SELECT median(n_ids)
        FROM (FROM volumes AS e WHERE e.dt < v.dt AND e.n_rows > 0 ORDER BY e.dt DESC LIMIT 7)
    )::DOUBLE AS usual_ids
    FROM volumes AS v
)
SELECT *, CASE WHEN n_rows = 0 THEN 'missing' WHEN 2 * n_ids < usual_ids THEN 'short'
               WHEN n_rows > n_ids THEN 'repeated' ELSE 'ok' END AS status
FROM compared
