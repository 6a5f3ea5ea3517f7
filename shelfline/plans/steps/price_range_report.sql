SELECT * FROM {{validate_raw_feed}} WHERE check_name = 'between'
