SELECT * FROM {{typed_records > daily_rows}} WHERE price >= 0 AND stock >= 0
