WITH RECURSIVE shingles AS MATERIALIZED (
    SELECT DISTINCT text_key,
           translate(three_words, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS shingle
    FROM ({{word_windows}})
    WHERE place <= greatest(n_words - 2, 1)
), sizes AS (
    SELECT text_key, count(*) AS size FROM shingles GROUP BY ALL
), links AS MATERIALIZED (
    SELECT one, other
    FROM (
        SELECT a.text_key AS one, b.text_key AS other, count(*) AS shared
        FROM shingles a JOIN shingles b USING (shingle)
        GROUP BY ALL
    )
    JOIN sizes a ON a.text_key = one
    JOIN sizes b ON b.text_key = other
    WHERE 100 * shared >= 90 * (a.size + b.size - shared)
), reachable AS (
    SELECT md5(text) AS text_key, min(doc_id) AS reached FROM documents GROUP BY ALL
    UNION
    SELECT other, reached FROM reachable JOIN links ON one = text_key
), classes AS (
    SELECT text_key, size, min(reached) AS least_id
    FROM reachable JOIN sizes USING (text_key)
    GROUP BY ALL
)
SELECT doc_id, coalesce(size, 0) AS n_shingles, if(size > 0, least_id, doc_id) AS component_id
FROM documents LEFT JOIN classes ON text_key = md5(text)
