WITH members AS (
    SELECT dt, member.key AS field_name, nullif(member.type, 'NULL') AS kind,
           try_cast(member.value::VARCHAR AS BIGINT) IS NOT NULL AS fits,
           try_cast(member.value::VARCHAR AS DOUBLE) AS number
    FROM {{line_objects}}, json_each(item) AS member
), fields AS (
    SELECT field_name,
           CASE WHEN bool_and(kind LIKE '%BIGINT' AND fits) FILTER (kind IS NOT NULL) THEN 'long'
                WHEN bool_and(kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')) THEN 'double'
                WHEN bool_and(kind = 'BOOLEAN') THEN 'boolean'
                WHEN bool_and(kind = 'ARRAY') THEN 'array'
                WHEN bool_and(kind = 'OBJECT') THEN 'struct'
                ELSE 'string' END AS stored_type
    FROM members
    GROUP BY field_name
), days AS (
    SELECT dt, count(*) AS n_rows FROM {{line_objects}} GROUP BY dt
), totals AS (
    SELECT dt, field_name, count(kind) AS n_values, fsum(number) AS total
    FROM members
    GROUP BY dt, field_name
)
SELECT dt, field_name, stored_type, n_rows, coalesce(n_values, 0) AS n_values,
       CASE WHEN stored_type IN ('long', 'double') THEN total END AS number_sum
FROM (SELECT * FROM days, fields) LEFT JOIN totals USING (dt, field_name)
