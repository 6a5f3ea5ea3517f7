WITH cells AS (
    SELECT *, CASE WHEN kind = 'text' THEN length(text) WHEN isfinite(number) THEN number END AS x
    FROM {{staged_products > column_values}}
    WHERE kind <> 'other' AND column_name NOT IN ('id', 'source', 'dt')
)
SELECT dt, column_name, count(*) AS n_rows, count(*) - count(x) AS n_missing,
       count(DISTINCT if(number = 0, '0', text)) FILTER (x IS NOT NULL) AS n_distinct,
       min(x) AS min_value, max(x) AS max_value, avg(x) AS mean_value, stddev_pop(x) AS stddev_value
FROM cells
GROUP BY dt, column_name
