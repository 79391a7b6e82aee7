SELECT company_id, tax_code, run_id, run_at, outcome
FROM ({{sent_record_outcomes}})
WHERE tax_code <> ''
QUALIFY row_number() OVER (PARTITION BY company_id, tax_code ORDER BY run_at DESC, run_id DESC) = 1
    AND outcome <> 'accepted'
