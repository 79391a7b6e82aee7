WITH dated AS (
    SELECT office_id, company_id,
           list_transform([expiration_date], {{read_strict_date}})[1] AS expires,
           DATE '2026-04-01' AS today
    FROM ({{latest_visit_per_employee}}) JOIN ({{visit_date_backfill}}) USING (examination_id)
)
SELECT office_id, company_id, count(*) AS employees,
       count(*) FILTER (expires < today) AS expired,
       count(*) FILTER (expires BETWEEN today AND today + 60) AS due_soon,
       count(*) FILTER (expires > today + 60) AS due_later,
       count(*) - count(expires) AS undated,
       min(expires) FILTER (expires < today) AS oldest_expiration
FROM dated
GROUP BY ALL
