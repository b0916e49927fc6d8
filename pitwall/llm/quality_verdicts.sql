WITH texts AS (
    SELECT doc_id, source, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        count(*) OVER (PARTITION BY source) AS host_size
    FROM documents
), worded_lines AS (
    SELECT *, regexp_extract_all(regexp_replace(lower(line), '[0-9]+', '0', 'g'), '[^\x20\x09-\x0D]+') AS normalised
    FROM (SELECT doc_id, source, host_size, unnest(string_split(body, chr(10))) AS line FROM texts)
    WHERE len(normalised) > 0
), line_counts AS (
    SELECT doc_id, count(*) - count(DISTINCT line) AS repeated,
        count(*) FILTER (spread > 10 AND spread > 0.01 * host_size) AS removed_lines,
        sum(len(normalised)) FILTER (spread > 10 AND spread > 0.01 * host_size) AS removed_words
    FROM (SELECT *, count(DISTINCT doc_id) OVER (PARTITION BY source, normalised) AS spread FROM worded_lines)
    GROUP BY doc_id
), runs AS (
    SELECT doc_id, place,
        string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING) AS run
    FROM (SELECT doc_id, len(words) AS total, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
    QUALIFY place + 7 <= total
), repeats AS (
    SELECT doc_id, count(DISTINCT place + step) AS covered
    FROM (FROM runs QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1), range(8) steps(step)
    GROUP BY doc_id
)
SELECT doc_id,
    len(words) AS n_words,
    length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
    coalesce(repeated, 0) AS n_dup_lines,
    coalesce(covered, 0) AS n_repeat_words,
    coalesce(removed_lines, 0) AS n_removed_lines,
    coalesce(removed_words, 0)::BIGINT AS n_removed_words,
    n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed,
    n_removed_words > 0 AND (n_words - n_removed_words < 20 OR 100 * (n_words - n_removed_words) < 25 * n_words) AS depleted,
    NOT base_failed AND NOT depleted AS kept
FROM texts LEFT JOIN line_counts USING (doc_id) LEFT JOIN repeats USING (doc_id)
