SELECT * FROM {{staged_products > day_quality > check_report}}
