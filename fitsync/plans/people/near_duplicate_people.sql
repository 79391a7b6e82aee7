-- Names are lists of characters, because DuckDB's edit distance counts bytes.
WITH people AS (
    SELECT id, birthdate, fiscal_code, trim(strip_accents(lower(name)), ' ') AS name,
           regexp_extract_all(trim(strip_accents(lower(surname)), ' '), '(?s).') AS letters,
           list_transform(range(len(letters)), lambda i: letters[:i] || letters[i + 2:]) AS shortened
    FROM patients
)
SELECT a.id AS patient_id, b.id AS other_patient_id, (a.letters <> b.letters)::INT AS surname_edits,
       coalesce(a.fiscal_code = b.fiscal_code AND a.fiscal_code <> '', false) AS same_tax_code
FROM people a JOIN people b ON a.id < b.id AND a.birthdate = b.birthdate AND a.name = b.name
WHERE a.letters = b.letters
   OR list_contains(a.shortened, b.letters)
   OR list_contains(b.shortened, a.letters)
   OR list_bool_or(list_transform(a.shortened, lambda rest, i: rest = b.shortened[i]))
