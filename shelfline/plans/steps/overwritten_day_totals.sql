SELECT * FROM {{warehouse_products > day_totals}} ANTI JOIN staged_products USING (dt)
UNION ALL
SELECT * FROM {{staged_products > day_totals}}
