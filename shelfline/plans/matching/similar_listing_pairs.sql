WITH listings AS (
    SELECT id, brand,
           list_distinct([lower(w) FOR w IN regexp_extract_all(title, '[A-Za-z0-9]+')]) AS words
    FROM {{warehouse_products > latest_rows}}
),
uses AS (SELECT id, brand, len(words) AS size, unnest(words) AS word FROM listings)
SELECT a.id AS id_a, b.id AS id_b, brand, count(*) / (a.size + b.size - count(*)) AS similarity
FROM uses AS a JOIN uses AS b USING (brand, word)
WHERE a.id < b.id
GROUP BY a.id, b.id, brand, a.size, b.size
HAVING similarity >= 0.7
