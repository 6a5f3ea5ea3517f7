WITH cleaned AS {{raw_products > clean_records}}
SELECT dt, id, title, category, brand, price, stock
FROM cleaned JOIN {{cleaned > day_quality}} USING (dt)
WHERE day_passes
