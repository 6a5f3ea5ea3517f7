SELECT * FROM {{line_objects > object_fields > flat_records}}
