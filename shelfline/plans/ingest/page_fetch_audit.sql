WITH sizes AS (
    SELECT request_id, coalesce(json_array_length(body, '$.products'), 0) AS size
    FROM {{good_pages}}
)
SELECT dt, attempt, count(*) AS n_pages,
       count(*) FILTER (http_status IS NULL) AS n_timeouts,
       count(*) FILTER (http_status <> 200) AS n_http_errors,
       count(*) FILTER (http_status = 200 AND size IS NULL) AS n_invalid_bodies,
       coalesce(sum(size), 0)::BIGINT AS n_records,
       count(*) FILTER (size = 0) AS n_empty,
       count(*) FILTER (size > 0 AND size < page_limit) AS n_short,
       max(elapsed_ms) AS slowest_ms,
       min(page_skip) FILTER (size IS NULL) AS first_bad_skip
FROM api_pages LEFT JOIN sizes USING (request_id)
GROUP BY dt, attempt
