SELECT row_id, company_id, fiscal_code,
       CASE WHEN {{stand_in_accepts}} THEN 'accepted'
            WHEN fiscal_code LIKE '%3' THEN 'rejected' ELSE 'unanswered' END AS outcome
FROM ({{pending_changes}})
