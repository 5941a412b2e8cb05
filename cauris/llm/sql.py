"""DuckDB reference queries for corpus jobs expressible in SQL, used to check results in tests."""

EXACT_DUPLICATES = r"""
WITH hashed AS (
    SELECT doc_id,
           sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256
    FROM documents)
SELECT doc_id, min(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id IS NOT DISTINCT FROM min(doc_id) OVER copies AS kept, text_sha256
FROM hashed
WINDOW copies AS (PARTITION BY text_sha256)
"""

TEXTS_WITHOUT_BOILERPLATE = r"""
WITH numbered AS MATERIALIZED (
    SELECT row_number() OVER () AS number, doc_id, text, source FROM documents),
split AS (
    SELECT number, source, unnest(string_split(text, chr(10))) AS line,
           generate_subscripts(string_split(text, chr(10)), 1) AS position
    FROM numbered),
lines AS (
    SELECT *, regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS trimmed
    FROM split),
widespread AS (
    SELECT trimmed, true AS goes FROM lines WHERE trimmed <> '' AND source <> ''
    GROUP BY trimmed HAVING count(DISTINCT source) >= 10),
rebuilt AS (
    SELECT number, count(goes) AS lines_removed,
           coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (goes IS NULL), '') AS rest
    FROM lines LEFT JOIN widespread USING (trimmed) GROUP BY number)
SELECT doc_id, coalesce(lines_removed, 0) AS lines_removed,
       coalesce(length(text) - length(rest), 0) AS chars_removed, rest AS text
FROM numbered LEFT JOIN rebuilt USING (number)
"""
