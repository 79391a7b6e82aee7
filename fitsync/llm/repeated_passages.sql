-- Texts are in hexadecimal, two digits a byte, and in blocks, so that no long one is read per window.
WITH texts AS MATERIALIZED (
    SELECT md5(text) AS text_key, hex(encode(text)) AS digits, strlen(text) AS n_bytes, copies
    FROM (SELECT coalesce(text, '') AS text, count(*) AS copies FROM documents GROUP BY ALL)
), blocks AS (
    SELECT text_key, copies, unnest(blocks) AS block, generate_subscripts(blocks, 1) - 1 AS block_no
    FROM (SELECT *, regexp_extract_all(digits, '.{1,800}') AS blocks FROM texts)
), windows AS (
    SELECT text_key, copies, 400 * block_no + shift AS start,
           md5_number(substr(two_blocks, 2 * shift + 1, 800)) AS content
    FROM (
        SELECT *, unnest(range(least(strlen(two_blocks) // 2 - 399, 400))) AS shift
        FROM (
            SELECT *, concat(block, lead(block) OVER in_text) AS two_blocks
            FROM blocks
            WINDOW in_text AS (PARTITION BY text_key ORDER BY block_no)
        )
    )
), stops AS (
    SELECT text_key, start, true AS is_repeat
    FROM windows
    QUALIFY sum(copies) OVER (PARTITION BY content) > 1
    UNION ALL
    SELECT text_key, n_bytes, false FROM texts
), gaps AS (
    SELECT *, coalesce(lag(start) OVER (PARTITION BY text_key ORDER BY start) + 400, 0) AS kept_from
    FROM stops
    QUALIFY kept_from = 0 OR kept_from < start
), kept AS (
    SELECT text_key, n_bytes, count(*) FILTER (is_repeat) AS n_spans,
           unhex(string_agg(digits[2 * kept_from + 1 : 2 * start], '' ORDER BY start)) AS bytes
    FROM gaps JOIN texts USING (text_key)
    GROUP BY ALL
)
SELECT doc_id, n_bytes, n_bytes - octet_length(bytes) AS n_removed, n_spans,
       sha256(bytes) AS kept_sha256
FROM documents JOIN kept ON text_key = md5(coalesce(text, ''))
