-- The row that stands for each day and id.
SELECT * EXCLUDE (copy_no) FROM {{ranked_rows}} WHERE copy_no = 1
