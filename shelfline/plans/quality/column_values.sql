-- One row per row and column, with the value as text and the kind of the column.
SELECT day AS dt, column_name, cell[1] AS text,
       CASE WHEN column_name IN ('id', 'price', 'rating', 'stock', 'weight', 'width', 'height',
                                 'depth') THEN 'number'
            WHEN column_name IN ('tags', 'created_at', 'is_price_reasonable') THEN 'other'
            ELSE 'text' END AS kind,
       CASE WHEN kind = 'number' THEN try_cast(text AS DOUBLE) END AS number
FROM (
    UNPIVOT (SELECT dt AS day, [COLUMNS(*)::VARCHAR] FROM input_rows)
    ON COLUMNS(* EXCLUDE (day)) INTO NAME column_name VALUE cell
)
