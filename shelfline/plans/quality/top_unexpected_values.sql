WITH offences AS (
    SELECT dt, unnest(['not_null', 'unique', 'between', 'regex']) AS check_name,
           unnest([fails_not_null, fails_unique, fails_between, fails_regex]) AS fails,
           unnest([raw.id, id::VARCHAR, raw.price, category]) AS bad_value
    FROM {{raw_products > read_values > row_failures}}
),
counts AS (
    SELECT dt, check_name, bad_value, count(*) AS n_records FROM offences WHERE fails GROUP BY ALL
)
SELECT *, row_number() OVER (
    PARTITION BY dt, check_name ORDER BY n_records DESC, bad_value NULLS FIRST
)::INT AS place
FROM counts
QUALIFY place <= 20
