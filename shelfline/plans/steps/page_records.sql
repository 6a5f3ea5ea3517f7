SELECT * EXCLUDE (dt, attempt, page_skip, created_at, source)
FROM {{page_objects > object_fields > flat_records}}
