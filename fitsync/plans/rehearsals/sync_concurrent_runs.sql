SELECT company_id, 2::BIGINT AS runs_refused, least(count(row_id), 1) AS runs_posted,
       1::BIGINT AS runs_committed, count(row_id) AS posted_rows,
       count(*) FILTER ({{stand_in_accepts}}) AS accepted_rows
FROM (SELECT DISTINCT company_id FROM stored_rows WHERE kind = 'export')
LEFT JOIN ({{capped_changeset}}) USING (company_id)
GROUP BY company_id
