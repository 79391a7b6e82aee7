WITH held AS (
    SELECT *, count(*) OVER (PARTITION BY company_id, tax_code) AS times_accepted
    FROM ({{sent_records}})
    WHERE outcome = 'accepted'
    QUALIFY row_number() OVER (
        PARTITION BY company_id, tax_code ORDER BY run_at DESC, run_id DESC, record_no DESC
    ) = 1
)
SELECT company_id, run_id, run_at AS accepted_at, times_accepted, unnest({{logged_payload}})
FROM held
