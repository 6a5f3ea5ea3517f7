-- Tags joined into one text.
SELECT * REPLACE (
    CASE WHEN tags IS NOT NULL THEN coalesce(array_to_string(tags, '|'), '') END AS tags
)
FROM input_rows
