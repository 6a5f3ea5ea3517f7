SELECT * FROM {{typed_numbers}} WHERE price >= 0 AND stock >= 0
