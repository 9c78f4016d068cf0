-- Each document without the lines that over 2 % of its source's documents, and at least four, contain.
WITH pages AS (
    SELECT doc_id, source, string_split(coalesce(text, ''), chr(10)) AS lines,
        count(*) OVER (PARTITION BY source) AS n_pages
    FROM documents
), numbered AS (
    SELECT *, regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS normal
    FROM (SELECT doc_id, source, n_pages, unnest(lines) AS line, unnest(range(len(lines))) AS number FROM pages)
), counted AS (
    SELECT *, count(DISTINCT doc_id) OVER (PARTITION BY source, normal) AS n_docs FROM numbered
), judged AS (
    SELECT *, normal <> '' AND n_docs >= 4 AND n_docs / n_pages > 0.02 AS is_removed FROM counted
)
SELECT doc_id, source, count(*) AS n_lines, count(*) FILTER (is_removed) AS n_removed_lines,
    coalesce(sum(length(line)) FILTER (is_removed), 0)::BIGINT AS n_removed_chars,
    coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (NOT is_removed), '') AS clean_text
FROM judged GROUP BY doc_id, source
