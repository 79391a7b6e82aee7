SELECT * EXCLUDE (row_id, kind)
         REPLACE (date_trunc('millisecond', last_visit_date) AS last_visit_date)
FROM stored_rows
WHERE kind = 'snapshot'
