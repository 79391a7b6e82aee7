WITH offered AS (
    SELECT * REPLACE (to_json(struct_pack({{record_fields}}))::VARCHAR AS _hash), false AS broken,
           dense_rank() OVER (PARTITION BY company_id ORDER BY version)::INT AS run_no
    FROM stored_rows
    WHERE kind = 'export'
)
SELECT company_id, version, status, total_rows, changed_rows, sent_rows, failed_codes, snapshot_rows
FROM ({{successive_runs}})
JOIN (SELECT DISTINCT company_id, run_no, version FROM offered) USING (company_id, run_no)
