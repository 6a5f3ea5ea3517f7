WITH s AS (SELECT dt, id, list(p ORDER BY p) AS copies FROM staged_products AS p GROUP BY dt, id),
w AS (SELECT dt, id, list(p ORDER BY p) AS copies FROM warehouse_products AS p GROUP BY dt, id),
ids AS (
    SELECT coalesce(s.dt, w.dt) AS dt, len(s.copies) AS n_staged, len(w.copies) AS n_loaded,
           CASE WHEN w.dt IS NULL THEN 'staged' WHEN s.dt IS NULL THEN 'warehouse'
                WHEN s.copies IS NOT DISTINCT FROM w.copies THEN 'same'
                WHEN list_has_all(s.copies, w.copies) AND list_has_all(w.copies, s.copies)
                THEN 'repeated' ELSE 'different' END AS class
    FROM s FULL JOIN w ON s.dt = w.dt AND s.id IS NOT DISTINCT FROM w.id
)
SELECT dt, coalesce(sum(n_staged), 0)::BIGINT AS staged_rows,
       coalesce(sum(n_loaded), 0)::BIGINT AS warehouse_rows,
       count(*) FILTER (class = 'staged') AS only_staged,
       count(*) FILTER (class = 'warehouse') AS only_warehouse,
       count(*) FILTER (class = 'different') AS n_different,
       count(*) FILTER (class = 'repeated') AS n_repeated,
       count(*) FILTER (class = 'same') AS n_same
FROM ids
GROUP BY dt
