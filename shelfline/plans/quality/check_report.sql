-- One row per day and check, from each day's counts.
SELECT *, coalesce(unexpected_count = 0, element_count BETWEEN 1 AND 1000000) AS success
FROM (
    SELECT dt, n_rows AS element_count,
           unnest(['not_null', 'unique', 'row_count', 'between', 'regex']) AS check_name,
           unnest(['id', 'id', NULL, 'price', 'category']) AS column_name,
           unnest([null_ids, repeated_id_rows, NULL, bad_prices, bad_categories])
               AS unexpected_count
    FROM input_rows
)
