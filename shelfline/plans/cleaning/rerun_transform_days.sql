WITH earlier AS (SELECT dt, count(*) AS n_rows FROM staged_products GROUP BY dt),
landed AS (SELECT DISTINCT dt, true AS is_landed FROM raw_lines),
later AS (
    SELECT dt, count(*) AS n_rows, sum(stock) AS stock
    FROM (
        SELECT dt, stock FROM staged_products ANTI JOIN landed USING (dt)
        UNION ALL
        SELECT dt, stock FROM {{clean_lines}}
    )
    GROUP BY dt
)
SELECT dt,
       CASE WHEN is_landed IS NULL THEN 'kept'
            WHEN earlier.n_rows IS NULL THEN 'added' ELSE 'replaced' END AS outcome,
       coalesce(earlier.n_rows, 0) AS rows_before, coalesce(later.n_rows, 0) AS rows_after,
       coalesce(later.stock, 0)::BIGINT AS stock_after
FROM earlier FULL JOIN landed USING (dt) LEFT JOIN later USING (dt)
