-- The row of each id's latest day.
SELECT * FROM {{daily_rows}} WHERE id IS NOT NULL QUALIFY dt = max(dt) OVER (PARTITION BY id)
