WITH offered AS (
    SELECT *, run_no = 1 AND (company_id % 4 + 4) % 4 <> 3 AS broken
    FROM (SELECT *, unnest([1, 2]) AS run_no FROM ({{pending_in_order}}))
),
all_runs AS (
    SELECT DISTINCT company_id, unnest([1, 2]) AS run_no FROM stored_rows WHERE kind = 'export'
)
SELECT company_id, run_no, coalesce(status, 'no_changes') AS status,
       coalesce(changed_rows, 0) AS pending_before, coalesce(accepted_rows, 0) AS accepted_rows,
       coalesce(pending_after, 0) AS pending_after
FROM all_runs LEFT JOIN ({{successive_runs}}) USING (company_id, run_no)
