WITH files AS (
    SELECT dt, file_path, count(*) AS n_lines, max(landed_at) AS landed_at,
           string_agg(line_no || ' ' || line_text, chr(10) ORDER BY line_no) AS content
    FROM raw_lines
    GROUP BY dt, file_path
)
SELECT dt, file_path, n_lines, (landed_at::DATE - dt::DATE)::INT AS lag_days,
       nullif(
           first(file_path) OVER (PARTITION BY dt, content ORDER BY landed_at, file_path), file_path
       ) AS copy_of
FROM files
