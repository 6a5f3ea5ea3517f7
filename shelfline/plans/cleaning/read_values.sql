-- Raw records with their numbers and date read. The texts remain in the struct "raw".
SELECT * EXCLUDE (dimensions, wholes, decimals) REPLACE (
           wholes[1] AS id, wholes[2] AS stock,
           decimals[1] AS price, decimals[2] AS rating, decimals[3] AS weight,
           try_cast(regexp_extract(created_at, '^ *(\d{4}-\d\d-\d\d) *$', 1) AS DATE) AS created_at
       ),
       decimals[4] AS width, decimals[5] AS height, decimals[6] AS depth
FROM (
    SELECT *, struct_pack(id, stock, price, rating, weight, dimensions, created_at) AS raw,
           [
               try_cast(regexp_extract(text, '^ *([+-]?\d+)(\.\d*)? *$', 1) AS BIGINT)
               FOR text IN [id, stock]
           ] AS wholes,
           [
               try_cast(regexp_extract(
                   text, '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN|-?Infinity) *$', 1
               ) AS DOUBLE)
               FOR text
               IN [price, rating, weight, dimensions.width, dimensions.height, dimensions.depth]
           ] AS decimals
    FROM input_rows
)
