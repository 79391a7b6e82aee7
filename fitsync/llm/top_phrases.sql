WITH pieces AS MATERIALIZED (
    SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words
    FROM (
        SELECT coalesce(lang, 'und') AS lang,
               unnest(regexp_split_to_array(
                   translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                   '[.,;:!?\x0A-\x0D]'
               )) AS piece
        FROM documents
    )
), frequent AS MATERIALIZED (
    SELECT lang, size, array_to_string(words[place : place + size - 1], ' ') AS phrase, count(*) AS a
    FROM (SELECT lang, words, generate_subscripts(words, 1) AS place FROM pieces), range(1, 6) t(size)
    WHERE place + size - 1 <= len(words)
    GROUP BY ALL
    HAVING count(*) >= 100
), cuts AS (
    SELECT own.lang, own.phrase, own.a, head.a AS l, tail.a AS r, n, k,
           (1000 * own.a::HUGEINT * n // (head.a::HUGEINT * tail.a))::BIGINT AS score
    FROM (SELECT *, string_split(phrase, ' ') AS words, unnest(range(1, size)) AS k FROM frequent) own
    JOIN frequent head ON head.lang = own.lang AND head.phrase = array_to_string(words[: k], ' ')
    JOIN frequent tail ON tail.lang = own.lang AND tail.phrase = array_to_string(words[k + 1 :], ' ')
    JOIN (SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY ALL) totals
      ON totals.lang = own.lang
    QUALIFY row_number() OVER (PARTITION BY own.lang, own.phrase ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM cuts
WHERE NOT EXISTS (
    SELECT 1 FROM frequent longer
    WHERE longer.lang = cuts.lang AND longer.phrase != cuts.phrase AND longer.a >= cuts.a
      AND contains(' ' || longer.phrase || ' ', ' ' || cuts.phrase || ' ')
)
QUALIFY rank <= 2000
