-- The objects in the products arrays of all good pages.
SELECT *
FROM (
    SELECT request_id, dt, attempt, page_skip,
           generate_subscripts(items, 1)::INT AS record_no, unnest(items) AS item
    FROM (SELECT *, json_extract(body, '$.products[*]') AS items FROM {{good_pages}})
)
WHERE json_type(item) = 'OBJECT'
