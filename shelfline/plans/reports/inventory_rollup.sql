SELECT dt, ['brand', 'category', NULL, 'day'][grouping(category, brand) + 1] AS grain,
       category, brand, count(*) AS n_products, count(*) FILTER (stock = 0) AS n_out_of_stock,
       sum(stock)::BIGINT AS total_stock, sum(price * stock) AS stock_value,
       avg(price) AS mean_price
FROM {{warehouse_products > daily_rows}}
GROUP BY dt, ROLLUP (category, brand)
