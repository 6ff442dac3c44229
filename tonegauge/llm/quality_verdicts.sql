WITH split AS (
    SELECT doc_id, source, text, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
),
placed AS (SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
windows AS (
    SELECT doc_id, place, if(place + 4 <= n, string_agg(word, ' ') OVER ahead, NULL) AS sequence
    FROM placed
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
),
repeated AS (FROM windows QUALIFY count(sequence) OVER (PARTITION BY doc_id, sequence) > 1),
repeats AS (SELECT doc_id, count(DISTINCT place + step) AS n FROM repeated, range(5) AS steps(step) GROUP BY doc_id),
lines AS (
    SELECT *, regexp_extract_all(regexp_replace(lower(line), '[1-9]', '0', 'g'), '[^\x20\x09-\x0D]+') AS normalised
    FROM (SELECT doc_id, source, md5(text) AS document, unnest(string_split(text, chr(10))) AS line FROM documents)
    WHERE len(normalised) > 0
),
judged AS (
    SELECT *, count(DISTINCT document) OVER (PARTITION BY source, normalised)
        > greatest(5, 0.001 * count(DISTINCT document) OVER (PARTITION BY source)) AS goes
    FROM lines
),
losses AS (
    SELECT doc_id, count(*) - count(DISTINCT line) AS n_again, count(*) FILTER (goes) AS n_lines,
        sum(len(normalised)) FILTER (goes) AS n_lost
    FROM judged
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(length(array_to_string(words, '')), 0) AS word_chars,
    coalesce(len(regexp_extract_all(text, '[#*$%&|<>]')), 0) AS n_symbols, coalesce(n_again, 0) AS n_dup_lines,
    coalesce(repeats.n, 0) AS n_repeat_words, n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
    NOT base_failed AND coalesce(n_words - n_lost >= 10 AND 100 * (n_words - n_lost) >= 30 * n_words, true) AS kept,
    coalesce(n_lines, 0) AS n_removed_lines, coalesce(n_lost, 0)::BIGINT AS n_removed_words
FROM split LEFT JOIN repeats USING (doc_id) LEFT JOIN losses USING (doc_id)
