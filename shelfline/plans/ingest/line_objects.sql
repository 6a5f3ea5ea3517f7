-- The raw lines that are JSON objects.
SELECT dt, item
FROM (SELECT dt, CASE WHEN json_valid(line_text) THEN line_text::JSON END AS item FROM raw_lines)
WHERE json_type(item) = 'OBJECT'
