WITH RECURSIVE traits AS (
    SELECT id, [trim(regexp_replace(lower(title), '[ \t\r\n]+', ' ', 'g'), ' ')] AS trait
    FROM warehouse_products
    WHERE trait[1] <> ''
    UNION
    SELECT id, [category, [weight, width, height, depth]::VARCHAR]
    FROM warehouse_products
    WHERE weight > 0 AND width > 0 AND height > 0 AND depth > 0
      AND isfinite(greatest(weight, width, height, depth))
),
links AS (SELECT id, min(id) OVER (PARTITION BY trait) AS other FROM traits),
reached (id, origin) AS (
    SELECT id, id FROM warehouse_products
    UNION
    SELECT other, origin
    FROM reached JOIN (FROM links UNION SELECT other, id FROM links) USING (id)
    WHERE origin < other
)
SELECT id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached
GROUP BY id
