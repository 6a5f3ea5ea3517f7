-- Number the rows of each day and id, from the greatest. Nulls rank lowest, also inside tags.
SELECT *, row_number() OVER (
    PARTITION BY dt, id
    ORDER BY price DESC, stock DESC, title DESC, category DESC, brand DESC, rating DESC,
             [coalesce('.' || tag, '') FOR tag IN tags] DESC,
             warrantyinformation DESC, shippinginformation DESC, weight DESC, width DESC,
             height DESC, depth DESC, created_at DESC, source DESC, is_price_reasonable DESC
) AS copy_no
FROM input_rows
