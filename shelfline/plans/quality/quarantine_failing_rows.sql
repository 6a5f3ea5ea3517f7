SELECT dt, id, category, price, stock,
       concat_ws(',', if(fails_between, 'between', NULL), if(fails_not_null, 'not_null', NULL),
                 if(fails_regex, 'regex', NULL), if(fails_unique, 'unique', NULL)) AS failed_checks
FROM {{staged_products > row_failures}}
WHERE failed_checks <> ''
