SELECT * FROM {{raw_products > clean_records > flat_tags}}
