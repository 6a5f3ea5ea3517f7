WITH landed AS {{landed_records}},
cleaned AS {{landed > clean_records}},
days AS (
    SELECT *, CASE WHEN attempt IS NULL THEN 'extract_failed'
                   WHEN day_passes THEN 'loaded' ELSE 'rejected' END AS status
    FROM (SELECT DISTINCT dt FROM api_pages)
    LEFT JOIN {{usable_attempts}} USING (dt)
    LEFT JOIN {{cleaned > day_quality}} USING (dt)
    LEFT JOIN (SELECT dt, count(*) AS n_landed FROM landed GROUP BY dt) USING (dt)
    LEFT JOIN (SELECT dt, sum(stock) AS stock FROM cleaned GROUP BY dt) USING (dt)
)
SELECT dt, status, coalesce(n_landed, 0) AS landed_rows, coalesce(n_rows, 0) AS clean_rows,
       concat_ws(',',
           if(bad_prices > 0, 'between', NULL), if(null_ids > 0, 'not_null', NULL),
           if(bad_categories > 0, 'regex', NULL),
           if(status = 'rejected' AND clean_rows NOT BETWEEN 1 AND 1000000, 'row_count', NULL),
           if(repeated_id_rows > 0, 'unique', NULL)
       ) AS failed_checks,
       if(day_passes, n_rows, 0) AS loaded_rows, if(day_passes, stock, 0)::BIGINT AS loaded_stock
FROM days
