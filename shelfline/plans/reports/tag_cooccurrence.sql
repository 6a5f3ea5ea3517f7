WITH uses AS (
    SELECT DISTINCT id, lower(trim(unnest(tags), ' ')) AS tag
    FROM {{warehouse_products > latest_rows}}
),
counted AS (SELECT *, count(*) OVER (PARTITION BY tag) AS n FROM uses WHERE tag <> '')
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS n_both, a.n AS n_a, b.n AS n_b,
       count(*) * (SELECT count(DISTINCT id) FROM warehouse_products) / (a.n * b.n) AS lift
FROM counted AS a JOIN counted AS b ON a.id = b.id AND a.tag < b.tag
GROUP BY a.tag, b.tag, a.n, b.n
HAVING count(*) >= 2
