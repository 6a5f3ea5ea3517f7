WITH cells AS (
    SELECT *, count(text) OVER (PARTITION BY dt, column_name, text) AS n_alike
    FROM {{staged_products > column_values}}
),
judged AS (
    SELECT dt, rule_id, count(*) FILTER (
        CASE check_kind
            WHEN 'not_null' THEN text IS NULL
            WHEN 'unique' THEN n_alike > 1
            WHEN 'between' THEN isnan(number) OR number < min_value OR number > max_value
            ELSE NOT regexp_matches(text, regex_text)
                 AND NOT regexp_matches(regexp_replace(text, '\n$', ''), regex_text)
        END
    ) AS unexpected_count
    FROM quality_rules AS r JOIN cells ON lower(r.column_name) = cells.column_name
    WHERE check_kind IN ('not_null', 'unique')
       OR (check_kind = 'between' AND kind = 'number')
       OR (check_kind = 'regex' AND kind = 'text' AND regex_text IS NOT NULL)
    GROUP BY dt, rule_id
),
outcomes AS (
    SELECT dt, rule_id, suite_name, element_count, unexpected_count,
           CASE WHEN check_kind = 'row_count'
                THEN if(element_count < min_value OR element_count > max_value, 'failed', 'passed')
                WHEN unexpected_count IS NULL THEN 'invalid'
                ELSE if(unexpected_count = 0, 'passed', 'failed') END AS outcome
    FROM (SELECT dt, count(*) AS element_count FROM staged_products GROUP BY dt)
    JOIN quality_rules ON true
    LEFT JOIN judged USING (dt, rule_id)
)
SELECT *, bool_and(outcome = 'passed') OVER (PARTITION BY dt, suite_name) AS suite_passes
FROM outcomes
