SELECT *, {{sending_position}} AS row_position
FROM ({{newest_exports}}) ANTI JOIN ({{newest_snapshots}}) USING (company_id, _hash)
