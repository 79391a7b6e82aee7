WITH windows AS (
    SELECT *, count(*) OVER (PARTITION BY text_key, three_words) > 1 AS recurs
    FROM ({{word_windows}})
), words AS (
    SELECT text_key, n_words, sum(length(word)) AS word_chars, count_if(repeated) AS n_repeat_words
    FROM (
        SELECT *, bool_or(recurs) OVER covering AS repeated
        FROM windows
        WINDOW covering AS (PARTITION BY text_key ORDER BY place ROWS 2 PRECEDING)
    )
    GROUP BY ALL
), counted AS (
    SELECT doc_id, text,
           regexp_extract_all(coalesce(text, ''), '[^\n]*[^\x20\x09-\x0D][^\n]*') AS lines,
           coalesce(n_words, 0) AS n_words,
           coalesce(word_chars, 0)::BIGINT AS word_chars,
           len(regexp_extract_all(coalesce(text, ''), '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(n_repeat_words, 0)::BIGINT AS n_repeat_words
    FROM documents LEFT JOIN words ON text_key = md5(text)
)
SELECT * EXCLUDE (text, lines),
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
       NOT base_failed
       AND 10 * n_symbols <= n_words
       AND word_chars BETWEEN 3 * n_words AND 10 * n_words
       AND 10 * n_dup_lines <= 3 * len(lines)
       AND 10 * len(regexp_extract_all(text, '[^\pL\pM\t-\r ]')) <= 4 * word_chars
       AND 2 * len(regexp_extract_all(text, '\p{Lu}{2,}')) <= n_words
       AND 10 * len(regexp_extract_all(text, '(?m)^[ \t]*[-*•‣◦▪]')) <= 9 * len(lines)
       AND 10 * len(regexp_extract_all(text, '(?m)(\.\.\.|…)[ \t\r]*$')) <= 3 * len(lines)
       AND 100 * len(regexp_extract_all(text, '[\x00-\x08\x0E-\x1F\x{FFFD}]')) <= word_chars
       AND NOT regexp_matches(text, '(?i)lorem ipsum') AS kept
FROM counted
