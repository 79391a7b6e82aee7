SELECT company_id, status AS last_status, total_rows AS last_total_rows,
       changed_rows AS last_changed_rows, sent_rows AS last_sent_rows,
       failed_codes AS last_failed_codes, CASE WHEN sent_rows > 0 THEN 200 END AS last_status_code
FROM ({{sync_from_stored_state}})
