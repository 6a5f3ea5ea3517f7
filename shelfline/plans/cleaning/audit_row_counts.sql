WITH records AS (
    SELECT dt, copy_no = 1 AS survives,
           coalesce(price >= 0, false) AS has_price, coalesce(stock >= 0, false) AS has_stock,
           bool_or(has_price AND has_stock) OVER (PARTITION BY dt, id) AS had_valid
    FROM {{raw_products > typed_records > ranked_rows}}
)
SELECT dt, count(*) AS raw_rows, count(*) FILTER (NOT survives) AS duplicate_rows,
       count(*) FILTER (survives AND NOT has_price) AS bad_price_rows,
       count(*) FILTER (survives AND has_price AND NOT has_stock) AS bad_stock_rows,
       count(*) FILTER (survives AND has_price AND has_stock) AS clean_rows,
       count(*) FILTER (survives AND had_valid AND NOT (has_price AND has_stock)) AS lost_ids
FROM records
GROUP BY dt
