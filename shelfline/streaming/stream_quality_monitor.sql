SELECT * FROM {{staged_products > day_quality}}
