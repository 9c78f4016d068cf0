-- Each document's quality signals, its lines that the source repeats too often, and the verdict.
WITH texts AS (
    SELECT doc_id, source, coalesce(text, '') AS text, count(DISTINCT doc_id) OVER (PARTITION BY source) AS host_docs,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), windows AS (
    SELECT doc_id, unnest(range(len(words) - 2)) AS start,
        unnest(words[1:-3]) AS first_word, unnest(words[2:-2]) AS second_word, unnest(words[3:]) AS third_word
    FROM texts WHERE len(words) >= 3
), repeated_windows AS (
    SELECT doc_id, start FROM windows
    QUALIFY count(*) OVER (PARTITION BY doc_id, first_word, second_word, third_word) > 1
), repeats AS (
    SELECT doc_id, count(DISTINCT word) AS n
    FROM (SELECT doc_id, unnest([start, start + 1, start + 2]) AS word FROM repeated_windows)
    GROUP BY doc_id
), lines AS (
    SELECT *, trim(regexp_replace(regexp_replace(lower(line), '[1-9]', '0', 'g'), '[^\pL\pM\pN]+', ' ', 'g')) AS normal
    FROM (SELECT doc_id, source, host_docs, unnest(string_split(text, chr(10))) AS line FROM texts)
), counted_lines AS (
    SELECT *, count(DISTINCT doc_id) OVER (PARTITION BY source, normal) AS n_docs FROM lines
), judged_lines AS (
    SELECT doc_id, line, regexp_matches(line, '[^\x20\x09-\x0D]') AS has_word,
        normal <> '' AND CASE WHEN length(normal) >= 40 THEN n_docs > 5
            ELSE n_docs > 500 OR (n_docs >= 6 AND 100 * n_docs > 2 * host_docs) END AS is_removed
    FROM counted_lines
), line_totals AS (
    SELECT doc_id, count(*) FILTER (has_word) - count(DISTINCT line) FILTER (has_word) AS n_dup_lines,
        count(*) FILTER (is_removed) AS n_removed_lines,
        coalesce(sum(length(line)) FILTER (is_removed), 0)::BIGINT AS n_removed_chars,
        sum(length(line)) AS line_chars
    FROM judged_lines GROUP BY doc_id
), signals AS (
    SELECT *, len(words) AS n_words, coalesce(n, 0) AS n_repeat_words,
        n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
        n_removed_lines > 0 AND line_chars - n_removed_chars < greatest(0.25 * line_chars, 100) AS depleted
    FROM texts JOIN line_totals USING (doc_id) LEFT JOIN repeats USING (doc_id)
)
SELECT doc_id, n_words, length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols, n_dup_lines, n_repeat_words, base_failed,
    NOT (base_failed OR depleted) AS kept, n_removed_lines, n_removed_chars, depleted
FROM signals
