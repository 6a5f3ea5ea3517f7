-- The counts behind the five checks, for each day that has rows.
SELECT dt, count(*) AS n_rows, count(*) FILTER (fails_not_null) AS null_ids,
       count(*) FILTER (fails_unique) AS repeated_id_rows,
       count(*) FILTER (fails_between) AS bad_prices,
       count(*) FILTER (fails_regex) AS bad_categories,
       n_rows <= 1000000 AND null_ids + repeated_id_rows + bad_prices + bad_categories = 0
           AS day_passes
FROM {{row_failures}}
GROUP BY dt
