SELECT dt, count(DISTINCT file_path) AS files_before,
       ceil(count(*) / 1000000)::BIGINT AS files_after, count(*) AS n_lines,
       count(DISTINCT line_text) AS n_distinct_lines, sum(strlen(line_text))::BIGINT AS text_bytes
FROM raw_lines
GROUP BY dt
