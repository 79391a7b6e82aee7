WITH counted AS (
    SELECT *, date_trunc('month', local_start)::DATE AS visit_month,
           (SELECT count(*) FROM examination_details d
            WHERE d.examination_id = v.id AND d.deleted_at IS NULL AND {{is_integrative}}) AS tests
    FROM ({{employed_visits}}) v
    WHERE deleted_at IS NULL AND company_id IS NOT NULL
)
SELECT company_id, visit_month, count(*) AS visits, count(*) FILTER (no_show <> 0) AS missed,
       count(*) FILTER (eligible) AS released, count(DISTINCT patient_id) AS people,
       coalesce(sum(tests), 0)::BIGINT AS integrative_tests
FROM counted
GROUP BY ROLLUP (company_id, visit_month)
