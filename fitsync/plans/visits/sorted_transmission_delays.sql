WITH delays AS (
    SELECT company_id,
           list_transform([transmission_date], {{read_strict_date}})[1] - start_date::DATE AS delay
    FROM ({{employed_visits}})
    WHERE deleted_at IS NULL AND no_show = 0 AND company_id IS NOT NULL
)
SELECT company_id, list(delay ORDER BY delay) AS delays FROM delays WHERE delay IS NOT NULL GROUP BY 1
