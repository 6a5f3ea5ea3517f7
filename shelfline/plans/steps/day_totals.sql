SELECT dt, count(*) AS n_rows, sum(stock)::BIGINT AS total_stock FROM input_rows GROUP BY dt
