WITH RECURSIVE remaining (pass_no, category, x) AS (
    SELECT 0, category, ln(price) FROM {{warehouse_products > daily_rows}} WHERE price > 0
    UNION ALL
    SELECT pass_no + 1, category, x
    FROM (
        SELECT *, abs(x - avg(x) OVER peers) > 3 * stddev_pop(x) OVER peers + 1e-12 AS is_far
        FROM remaining
        WINDOW peers AS (PARTITION BY category)
    )
    QUALIFY bool_or(is_far) OVER (PARTITION BY category) AND NOT is_far
)
SELECT category, count(*) AS n_kept,
       max(count(*)) OVER (PARTITION BY category) - count(*) AS n_removed,
       exp(avg(x) - 3 * stddev_pop(x)) AS low_limit, exp(avg(x) + 3 * stddev_pop(x)) AS high_limit
FROM remaining
GROUP BY category, pass_no
QUALIFY pass_no = max(pass_no) OVER (PARTITION BY category)
