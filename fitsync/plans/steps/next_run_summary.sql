SELECT company_id, compared_to, if(sent_rows = 0, 'no_changes', 'dry_run') AS status, total_rows,
       changed_rows, sent_rows
FROM ({{sync_from_stored_state}})
