SELECT * FROM {{raw_products > read_values > day_quality > check_report}}
