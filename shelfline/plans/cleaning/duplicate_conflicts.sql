SELECT dt, id, count(*) AS n_copies,
       count(DISTINCT (brand, category, price, stock, title)) AS n_versions,
       concat_ws(',',
           CASE WHEN count(DISTINCT [brand]) > 1 THEN 'brand' END,
           CASE WHEN count(DISTINCT [category]) > 1 THEN 'category' END,
           CASE WHEN count(DISTINCT [price]) > 1 THEN 'price' END,
           CASE WHEN count(DISTINCT [stock]) > 1 THEN 'stock' END,
           CASE WHEN count(DISTINCT [title]) > 1 THEN 'title' END
       ) AS conflict_fields,
       min(price) FILTER (isfinite(price)) AS min_price,
       max(price) FILTER (isfinite(price)) AS max_price
FROM {{raw_products > read_values}}
WHERE id IS NOT NULL
GROUP BY dt, id
HAVING n_copies > 1
