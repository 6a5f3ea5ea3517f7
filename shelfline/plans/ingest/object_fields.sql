-- The raw fields of each JSON object.
SELECT * EXCLUDE (item),
       item ->> 'id' AS id, item ->> 'title' AS title, item ->> 'category' AS category,
       item ->> 'brand' AS brand, item ->> 'price' AS price, item ->> 'rating' AS rating,
       item ->> 'stock' AS stock,
       CASE WHEN json_type(item, '$.tags') = 'ARRAY' THEN item ->> '$.tags[*]' END AS tags,
       item ->> 'warrantyInformation' AS warrantyinformation,
       item ->> 'shippingInformation' AS shippinginformation,
       item ->> 'weight' AS weight,
       {
           'width': item ->> '$.dimensions.width',
           'height': item ->> '$.dimensions.height',
           'depth': item ->> '$.dimensions.depth'
       } AS dimensions,
       item ->> 'created_at' AS created_at, item ->> 'source' AS source
FROM input_rows
