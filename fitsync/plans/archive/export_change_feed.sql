WITH steps AS (
    SELECT company_id, version, lag(version) OVER (PARTITION BY company_id ORDER BY version) AS prior
    FROM (SELECT DISTINCT company_id, version FROM stored_rows WHERE kind = 'export')
    QUALIFY prior IS NOT NULL
),
employees AS (
    SELECT company_id, version, fiscal_code, row_id, struct_pack({{record_fields}}) AS content
    FROM stored_rows
    WHERE kind = 'export' AND fiscal_code <> ''
    QUALIFY row_id = max(row_id) OVER (PARTITION BY company_id, version, fiscal_code)
),
earlier AS (
    SELECT e.* REPLACE (s.version AS version)
    FROM employees e JOIN steps s ON s.company_id = e.company_id AND s.prior = e.version
),
later AS (SELECT * FROM employees SEMI JOIN steps USING (company_id, version))
SELECT company_id, version, fiscal_code,
       CASE WHEN earlier.row_id IS NULL THEN 'insert'
            WHEN later.row_id IS NULL THEN 'delete' ELSE 'update' END AS change_type,
       earlier.row_id AS old_row_id, later.row_id AS new_row_id
FROM earlier FULL JOIN later USING (company_id, version, fiscal_code)
WHERE earlier.content IS DISTINCT FROM later.content
