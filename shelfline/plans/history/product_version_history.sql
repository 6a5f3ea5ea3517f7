WITH marked AS (
    SELECT *, count(*) OVER (PARTITION BY id ORDER BY dt DESC) AS days_left,
           (title, category, brand, price) IS DISTINCT FROM
               lag((title, category, brand, price)) OVER (PARTITION BY id ORDER BY dt) AS is_start
    FROM {{warehouse_products > daily_rows}}
)
SELECT id, (row_number() OVER by_day)::INT AS version_no, title, category, brand, price,
       dt AS valid_from, lead(dt) OVER by_day AS valid_to,
       days_left - lead(days_left, 1, 0) OVER by_day AS n_days
FROM marked
WHERE is_start
WINDOW by_day AS (PARTITION BY id ORDER BY dt)
