SELECT dt, min(attempt) AS attempt
FROM (
    SELECT dt, attempt
    FROM api_pages
    GROUP BY ALL
    HAVING bool_and(request_id IN (SELECT request_id FROM {{good_pages}}))
)
GROUP BY dt
