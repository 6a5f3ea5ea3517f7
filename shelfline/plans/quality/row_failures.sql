-- Which of the four column checks each row fails.
SELECT *, id IS NULL AS fails_not_null,
       id IS NOT NULL AND count(*) OVER (PARTITION BY dt, id) > 1 AS fails_unique,
       coalesce(isnan(price) OR price < 0 OR price > 1000000, false) AS fails_between,
       coalesce(NOT regexp_full_match(category, '[A-Za-z0-9_ -]+\n?'), false) AS fails_regex
FROM input_rows
