SELECT company_id, version, count(*) AS row_count FROM stored_rows WHERE kind = 'export' GROUP BY ALL
