WITH spellings AS (
    SELECT brand,
           regexp_replace(replace(lower(brand), 'ς', 'σ'), '[^\p{L}\p{Nd}]', '', 'g') AS brand_key,
           count(DISTINCT id) AS n_products
    FROM warehouse_products
    GROUP BY brand
)
SELECT *,
       CASE WHEN brand_key = '' THEN 'Unknown'
            ELSE first(brand) OVER (PARTITION BY brand_key ORDER BY n_products DESC, brand)
       END AS canonical_brand
FROM spellings
