-- A lambda for the first level of a text's Unicode sort key, which ignores case and accents.
lambda text: regexp_extract(icu_sort_key(rtrim(text, ' '), 'en'), '^((?:..)*?)01', 1)
