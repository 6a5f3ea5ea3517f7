WITH cells AS (
    SELECT dt,
           unnest(['id', 'stock', 'price', 'rating', 'weight', 'width', 'height', 'depth',
                   'created_at']) AS field_name,
           unnest([raw.id, raw.stock, raw.price, raw.rating, raw.weight, raw.dimensions.width,
                   raw.dimensions.height, raw.dimensions.depth, raw.created_at]) AS text,
           unnest([id, stock, price, rating, weight, width, height, depth,
                   year(created_at)]) IS NOT NULL AS is_read
    FROM {{raw_products > read_values}}
),
counted AS (SELECT *, count(*) OVER (PARTITION BY dt, field_name, text) AS n_alike FROM cells)
SELECT dt, field_name, count(*) - count(text) AS n_missing,
       count(text) FILTER (NOT is_read) AS n_unreadable, count(*) FILTER (is_read) AS n_readable,
       count(*) FILTER (
           is_read AND field_name IN ('id', 'stock') AND trim(split_part(text, '.', 2), '0 ') <> ''
       ) AS n_cut,
       first(text ORDER BY n_alike DESC, text) FILTER (NOT is_read AND text IS NOT NULL)
           AS top_unreadable
FROM counted
GROUP BY dt, field_name
