WITH days AS (
    SELECT * FROM {{staged_products > day_quality}}
    UNION ALL
    SELECT dt, 0, 0, 0, 0, 0, false
    FROM {{staged_products > calendar_days}} ANTI JOIN staged_products USING (dt)
)
SELECT *, bool_and(success) OVER (PARTITION BY dt) AS day_passes FROM {{days > check_report}}
