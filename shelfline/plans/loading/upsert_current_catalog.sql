WITH reasonable AS (FROM staged_products WHERE is_price_reasonable),
offers AS (
    SELECT *, false AS is_staged FROM {{warehouse_products > latest_rows}}
    UNION ALL BY NAME
    SELECT *, true AS is_staged FROM {{reasonable > latest_rows}}
)
SELECT id, dt, title, category, brand, price, rating, stock,
       CASE WHEN NOT is_staged THEN 'kept'
            WHEN count(*) OVER (PARTITION BY id) = 1 THEN 'inserted' ELSE 'updated' END AS outcome
FROM offers
QUALIFY row_number() OVER (PARTITION BY id ORDER BY dt DESC, is_staged DESC) = 1
