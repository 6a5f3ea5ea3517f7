WITH priced AS (SELECT dt, id, category, price FROM staged_products WHERE isfinite(price)),
medians AS (
    SELECT dt, category, list_sort(list(price))[(count(*) + 1) // 2] AS median_price
    FROM priced GROUP BY dt, category
)
SELECT *, CASE WHEN price > 10 * median_price THEN 'high'
               WHEN 10 * price < median_price THEN 'low' END AS direction
FROM priced JOIN medians USING (dt, category)
WHERE direction IS NOT NULL
