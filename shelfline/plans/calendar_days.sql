-- Every calendar day from the least to the greatest dt.
SELECT strftime(unnest(generate_series(first_day, last_day, INTERVAL 1 DAY)), '%Y-%m-%d') AS dt
FROM (SELECT min(dt)::DATE AS first_day, max(dt)::DATE AS last_day FROM input_rows)
