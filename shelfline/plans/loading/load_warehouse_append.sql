WITH loaded AS (FROM warehouse_products UNION ALL BY NAME FROM staged_products)
SELECT * FROM {{loaded > flat_tags}}
