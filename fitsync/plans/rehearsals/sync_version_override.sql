WITH baseline AS (
    SELECT * FROM stored_rows
    WHERE kind = 'snapshot'
    QUALIFY version = min(version) OVER (PARTITION BY company_id)
),
sent AS (
    SELECT *, ({{sending_position}})::INT AS row_position
    FROM ({{newest_exports}}) ANTI JOIN baseline USING (company_id, _hash)
    QUALIFY row_position <= 20
)
SELECT company_id, row_position, compared_to, row_id, fiscal_code, {{stand_in_accepts}} AS accepted,
       EXISTS (SELECT 1 FROM ({{newest_snapshots}}) n
               WHERE n.company_id = sent.company_id AND n._hash = sent._hash) AS is_resend
FROM sent JOIN (SELECT DISTINCT company_id, version AS compared_to FROM baseline) USING (company_id)
