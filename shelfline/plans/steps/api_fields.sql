SELECT * EXCLUDE (created_at, source, dt, landed_at) FROM {{raw_products > flat_records}}
