SELECT dt, count(*) AS staged_rows,
       count(*) FILTER (
           NOT (isfinite(price) AND isfinite(rating) AND isfinite(weight)
                AND isfinite(width) AND isfinite(height) AND isfinite(depth))
       ) AS non_finite_rows,
       if(non_finite_rows > 0, 'refused', 'loaded') AS status,
       if(non_finite_rows > 0, 0, count(*)) AS loaded_rows,
       if(non_finite_rows > 0, 0, coalesce(sum(stock), 0))::BIGINT AS loaded_stock
FROM staged_products
GROUP BY dt
