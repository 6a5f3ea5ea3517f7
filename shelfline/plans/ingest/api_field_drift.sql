SELECT member.key AS field_name,
       CASE WHEN member.type = 'VARCHAR' THEN 'string'
            WHEN member.type IN ('BOOLEAN', 'ARRAY', 'OBJECT', 'NULL') THEN lower(member.type)
            ELSE 'number' END AS json_type,
       count(*) AS n_records, count(DISTINCT dt) AS n_days,
       min(dt) AS first_dt, max(dt) AS last_dt,
       member.key IN ('id', 'title', 'category', 'brand', 'price', 'rating', 'stock', 'tags',
                      'warrantyInformation', 'shippingInformation', 'weight', 'dimensions')
           AS is_kept
FROM {{page_objects}}, json_each(item) AS member
GROUP BY ALL
