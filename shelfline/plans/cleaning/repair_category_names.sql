WITH repairs AS (
    SELECT category,
           regexp_replace(category, '[^A-Za-z0-9_ -]', ' ', 'g') AS blanked,
           trim(regexp_replace(blanked, ' +', ' ', 'g')) AS words,
           count(*) AS n_rows, count(DISTINCT dt) AS n_days
    FROM {{staged_products > row_failures}}
    WHERE fails_regex
    GROUP BY category
)
SELECT category, coalesce(nullif(words, ''), 'misc') AS repaired_category, n_rows, n_days,
       coalesce(nullif(words, ''), 'misc') IN (SELECT category FROM staged_products) AS is_known
FROM repairs
