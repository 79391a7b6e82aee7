-- One row per visit and missing date, with the visit that fills it, found among all earlier ones.
WITH dates AS (
    SELECT *, coalesce(value NOT IN {{zero_dates}}, false) AS present
    FROM ({{employed_visits}}) UNPIVOT INCLUDE NULLS (
        value FOR column_name IN (expiration_date, transmission_date, result_file_date)
    )
)
SELECT own.id AS examination_id, own.column_name, donor.id AS donor_id, donor.value AS donor_value,
       CASE WHEN donor.present THEN donor.deleted_at IS NOT NULL END AS donor_deleted,
       CASE WHEN donor.present THEN donor.release_date IS NULL END AS donor_unreleased,
       CASE WHEN donor.present THEN donor.company_id IS DISTINCT FROM own.company_id END
           AS donor_other_company
FROM (SELECT * FROM dates WHERE NOT present) own
LEFT JOIN (SELECT * FROM dates WHERE present AND no_show = 0) donor
       ON donor.patient_id = own.patient_id AND donor.column_name = own.column_name
      AND donor.start_date < own.start_date
QUALIFY row_number() OVER (
    PARTITION BY own.id, own.column_name ORDER BY donor.start_date DESC, donor.id DESC
) = 1
