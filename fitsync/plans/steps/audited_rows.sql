SELECT company_id, count(*) AS records FROM ({{newest_exports}}) GROUP BY company_id
