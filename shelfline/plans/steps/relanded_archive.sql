SELECT * EXCLUDE (landed_at) FROM {{raw_products > flat_records}}
