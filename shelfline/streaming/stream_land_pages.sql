SELECT dt, page_skip, record_no, attempt, id, title, price, stock
FROM {{page_objects > object_fields}}
SEMI JOIN (SELECT dt, page_skip, min(attempt) AS attempt FROM {{good_pages}} GROUP BY ALL)
USING (dt, page_skip, attempt)
