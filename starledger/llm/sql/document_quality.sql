WITH split AS (
    SELECT row_number() OVER () AS row_no, doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(body, chr(10))
            IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
),
windows AS (
    SELECT row_no, place, word, lead(word) OVER in_order AS second,
           lead(word, 2) OVER in_order AS third
    FROM (SELECT row_no, unnest(words) AS word, unnest(range(len(words))) AS place FROM split)
    WINDOW in_order AS (PARTITION BY row_no ORDER BY place)
),
repeats AS (
    SELECT row_no, unnest([place, place + 1, place + 2]) AS covered
    FROM windows WHERE third IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY row_no, word, second, third) > 1
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(repeated, 0) AS n_repeat_words,
       n_words < 50 OR 2 * n_repeat_words > n_words AS base_failed,
       NOT base_failed
           AND 20 * n_symbols <= length(body)
           AND len(regexp_extract_all(body, '\p{Lu}')) <= 0.3 * length(body)
           AND len(regexp_extract_all(body, '[^\p{L}\p{M}\x20\x09-\x0D]')) <= 0.4 * length(body)
           AND word_chars BETWEEN 2 * n_words AND 15 * n_words
           AND 2 * n_dup_lines <= len(lines)
           AND 100 * len(regexp_extract_all(body, '[\x{FFFD}\x00]')) <= length(body) AS kept
FROM split
LEFT JOIN (SELECT row_no, count(DISTINCT covered) AS repeated FROM repeats GROUP BY row_no)
    USING (row_no)
