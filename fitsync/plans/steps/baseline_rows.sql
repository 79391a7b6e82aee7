SELECT company_id, version, row_id, {{record_fields}}, _hash
FROM stored_rows SEMI JOIN ({{logged_cursors}}) USING (company_id, version)
WHERE kind = 'snapshot'
