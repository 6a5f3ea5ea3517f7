WITH summaries AS (
    SELECT column_name, kind, count(*) AS n_rows, count(text) AS n_values,
           min(number) AS low, max(number) AS high,
           CASE WHEN bool_and(regexp_full_match(text, '[a-z_]+\n?')) THEN '^[a-z_]+$'
                WHEN bool_and(regexp_full_match(text, '[\w -]+\n?')) THEN '^[A-Za-z0-9_\- ]+$'
                WHEN bool_and(regexp_full_match(text, '[!-~]([ -~]*[!-~])?\n?'))
                THEN '^[!-~]([ -~]*[!-~])?$'
                WHEN bool_and(regexp_full_match(text, '[^\t\r\n]*\n?')) THEN '^[^\t\r\n]*$'
           END AS pattern
    FROM {{warehouse_products > column_values}}
    WHERE column_name <> 'dt'
    GROUP BY column_name, kind
),
learned (check_kind, column_name, min_value, max_value, regex_text, n_observed) AS (
    SELECT 'between', column_name, least(2 * low, 0), greatest(2 * high, 0), NULL, n_values
    FROM summaries WHERE column_name <> 'id' AND isfinite(low) AND isfinite(high)
    UNION ALL
    SELECT 'not_null', column_name, NULL, NULL, NULL, n_rows FROM summaries WHERE n_values = n_rows
    UNION ALL
    SELECT 'regex', column_name, NULL, NULL, pattern, n_values
    FROM summaries WHERE kind = 'text' AND pattern IS NOT NULL
    UNION ALL
    SELECT 'row_count', NULL, ceil(median(n) / 2), 2 * median(n), NULL, count(*)
    FROM (SELECT count(*) AS n FROM warehouse_products GROUP BY dt) HAVING count(*) > 0
)
SELECT (SELECT coalesce(max(rule_id), 0) FROM quality_rules)
           + row_number() OVER (ORDER BY check_kind, column_name) AS rule_id,
       'suggested' AS suite_name, *
FROM learned AS l
WHERE NOT EXISTS (
    FROM quality_rules AS k
    WHERE k.check_kind = l.check_kind
      AND (l.column_name IS NULL OR lower(k.column_name) = l.column_name)
      AND (l.min_value IS NULL OR (k.min_value >= l.min_value AND k.max_value <= l.max_value))
      AND (l.regex_text IS NULL OR k.regex_text = l.regex_text)
)
