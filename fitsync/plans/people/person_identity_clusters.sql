WITH RECURSIVE marks AS (
    SELECT id, kind,
           translate(trim(mark, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
               AS value
    FROM patients UNPIVOT (mark FOR kind IN (fiscal_code, email))
    WHERE value <> '' AND NOT (kind = 'fiscal_code' AND value = 'xxxxxxxxxxxxxxx0')
),
links AS (SELECT a.id AS here, b.id AS there FROM marks a JOIN marks b USING (kind, value)),
reached AS (
    SELECT id AS patient_id, id AS other FROM patients
    UNION
    SELECT patient_id, there FROM reached JOIN links ON here = other
)
SELECT patient_id, min(other) AS cluster_id, count(*) AS cluster_size FROM reached GROUP BY 1
