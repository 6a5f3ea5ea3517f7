SELECT * FROM {{line_objects > object_fields > clean_records}}
