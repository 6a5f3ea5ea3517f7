SELECT dt, attempt, id, count(DISTINCT page_skip) AS n_pages, count(*) AS n_copies,
       min(page_skip) AS first_skip, max(page_skip) AS last_skip
FROM {{page_objects > object_fields > read_values}}
WHERE id IS NOT NULL
GROUP BY dt, attempt, id
HAVING n_pages > 1
