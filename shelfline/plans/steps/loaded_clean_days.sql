SELECT * FROM {{staged_products > flat_tags}}
