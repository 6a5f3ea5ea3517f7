SELECT * EXCLUDE (request_id, attempt, page_skip, record_no)
         REPLACE (dt AS created_at, 'catalog_api' AS source)
FROM {{page_objects > object_fields}} SEMI JOIN {{usable_attempts}} USING (dt, attempt)
