SELECT text_key, n_words, place, word,
       concat_ws(' ', word, lead(word) OVER in_text, lead(word, 2) OVER in_text) AS three_words
FROM (
    SELECT text_key, len(words) AS n_words, unnest(words) AS word,
           generate_subscripts(words, 1) AS place
    FROM (
        SELECT md5(text) AS text_key, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words
        FROM (SELECT DISTINCT text FROM documents)
    )
)
WINDOW in_text AS (PARTITION BY text_key ORDER BY place)
