SELECT file_path, line_no, dt,
       CASE WHEN regexp_full_match(line_text, '[ \t]*') THEN 'blank'
            WHEN NOT json_valid(line_text) THEN 'invalid_json'
            WHEN json_type(line_text) <> 'OBJECT' THEN 'not_object' END AS reason,
       line_text
FROM raw_lines
WHERE reason IS NOT NULL
