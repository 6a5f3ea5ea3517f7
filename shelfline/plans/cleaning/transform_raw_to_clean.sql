SELECT * FROM {{clean_lines > flat_tags}}
