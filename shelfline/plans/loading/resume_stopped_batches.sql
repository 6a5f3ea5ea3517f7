WITH progress AS (
    SELECT dt, ['extract', 'transform', 'validate', 'done'][max(stage_no)] AS resumed_at
    FROM (
        SELECT dt, 1 AS stage_no FROM api_pages UNION SELECT dt, 2 FROM raw_lines
        UNION SELECT dt, 3 FROM staged_products UNION SELECT dt, 4 FROM warehouse_products
    )
    GROUP BY dt
),
products AS (
    FROM (
        SELECT *, 'extract' AS resumed_at FROM {{landed_records > clean_records}}
        UNION ALL BY NAME SELECT *, 'transform' AS resumed_at FROM {{clean_lines}}
        UNION ALL BY NAME SELECT *, 'validate' AS resumed_at FROM staged_products
        UNION ALL BY NAME SELECT *, 'done' AS resumed_at FROM warehouse_products
    )
    SEMI JOIN progress USING (dt, resumed_at)
)
SELECT dt, resumed_at,
       CASE WHEN resumed_at = 'done' OR day_passes THEN 'loaded'
            WHEN resumed_at = 'extract' AND attempt IS NULL THEN 'extract_failed'
            ELSE 'rejected' END AS status,
       if(status = 'loaded', n_rows, 0) AS warehouse_rows,
       if(status = 'loaded', stock, 0)::BIGINT AS warehouse_stock
FROM progress
LEFT JOIN {{usable_attempts}} USING (dt)
LEFT JOIN {{products > day_quality}} USING (dt)
LEFT JOIN (SELECT dt, sum(stock) AS stock FROM products GROUP BY dt) USING (dt)
