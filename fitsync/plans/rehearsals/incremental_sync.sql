WITH offered AS (
    SELECT *, patient_id AS row_id, to_json(struct_pack({{record_fields}}))::VARCHAR AS _hash,
           unnest([1, 2, 3]) AS run_no, false AS broken
    FROM ({{latest_record_extract}})
)
SELECT company_id, run_no, status, total_rows, changed_rows, sent_rows, failed_codes, snapshot_rows
FROM ({{successive_runs}})
