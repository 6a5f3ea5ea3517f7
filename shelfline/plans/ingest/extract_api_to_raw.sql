SELECT * FROM {{landed_records > flat_records}}
