WITH members AS (
    SELECT dt, member.key AS field_name, nullif(member.type, 'NULL') AS kind,
           try_cast(member.value::VARCHAR AS BIGINT) IS NOT NULL AS fits
    FROM {{line_objects}}, json_each(item) AS member
)
SELECT dt, field_name,
       CASE WHEN bool_and(kind LIKE '%BIGINT' AND fits) FILTER (kind IS NOT NULL) THEN 'long'
            WHEN bool_and(kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')) THEN 'double'
            WHEN bool_and(kind = 'BOOLEAN') THEN 'boolean'
            WHEN bool_and(kind = 'ARRAY') THEN 'array'
            WHEN bool_and(kind = 'OBJECT') THEN 'struct'
            ELSE 'string' END AS inferred_type,
       count(*) AS n_present, count(*) - count(kind) AS n_null
FROM members
GROUP BY dt, field_name
