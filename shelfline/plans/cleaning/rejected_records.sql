SELECT dt, id, price, stock,
       CASE WHEN copy_no > 1 THEN 'duplicate'
            WHEN price IS NULL THEN 'price_missing' WHEN price < 0 THEN 'price_negative'
            WHEN stock IS NULL THEN 'stock_missing' WHEN stock < 0 THEN 'stock_negative'
       END AS reason
FROM {{raw_products > typed_records > ranked_rows}}
WHERE reason IS NOT NULL
