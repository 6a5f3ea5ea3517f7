SELECT * FROM {{warehouse_products > daily_rows > flat_tags}}
