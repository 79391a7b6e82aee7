SELECT company_id, version AS current_version, count(row_id) AS snapshot_rows
FROM ({{logged_cursors}})
LEFT JOIN (SELECT * FROM stored_rows WHERE kind = 'snapshot') USING (company_id, version)
GROUP BY ALL
