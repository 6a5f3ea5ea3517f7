WITH fields AS (
    SELECT dt, field_name, json_type(item, '$.' || field_name) AS kind,
           item ->> ('$.' || field_name) AS content
    FROM (SELECT * FROM {{page_objects}} SEMI JOIN {{usable_attempts}} USING (dt, attempt)),
         unnest([
             'id', 'title', 'category', 'brand', 'price', 'rating', 'stock', 'tags',
             'warrantyInformation', 'shippingInformation', 'weight', 'dimensions',
             'dimensions.width', 'dimensions.height', 'dimensions.depth'
         ]) AS known(field_name)
), typed AS (
    SELECT *, CASE WHEN kind = 'VARCHAR' THEN 'string'
                   WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                   ELSE lower(coalesce(kind, 'null')) END AS json_type
    FROM fields
    WHERE kind IS NOT NULL OR field_name NOT LIKE 'dimensions.%'
)
SELECT dt, field_name, json_type, count(kind) AS n_sent, count(*) AS n_landed,
       CASE WHEN json_type IN ('string', 'number') THEN count(DISTINCT content) END AS n_distinct
FROM typed
GROUP BY dt, field_name, json_type
