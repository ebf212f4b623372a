WITH split AS (
    SELECT doc_id, regexp_extract_all(ifnull(text, ''), '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(ifnull(text, ''), chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines,
        len(regexp_extract_all(ifnull(text, ''), '[#*$%&|<>]')) AS n_symbols
    FROM documents
),
phrases AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER onward || ' ' || lead(word, 2) OVER onward AS phrase
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split)
    WINDOW onward AS (PARTITION BY doc_id ORDER BY place)
),
repeats AS (
    SELECT doc_id, count(DISTINCT place + step) AS covered
    FROM (FROM phrases WHERE phrase IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1),
        range(3) AS steps (step)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, ifnull(length(array_to_string(words, '')), 0) AS word_chars, n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines, ifnull(covered, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM split
LEFT JOIN repeats USING (doc_id)
