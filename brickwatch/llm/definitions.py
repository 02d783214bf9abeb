"""DuckDB SQL reference implementations of two corpus queries. Document ids must be unique.

The queries are brute force, with no indexing or prefiltering, so they only suit small corpora.
"""

BENCHMARK_OVERLAP_SQL = r"""
WITH texts AS (
    SELECT doc_id, NULL AS item_id, true AS is_document, text FROM documents
    UNION ALL
    SELECT NULL, CAST(item_id AS VARCHAR), false, text FROM benchmark
), worded AS (
    SELECT * EXCLUDE (text), regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM texts
), sizes AS (
    SELECT DISTINCT least(len(words), 13) AS size
    FROM worded
    WHERE NOT is_document AND len(words) > 0
), runs AS (
    SELECT doc_id, item_id, is_document, size, unnest(
        [{'start': i, 'phrase': words[i : i + size - 1]} FOR i IN range(1, len(words) - size + 2)],
        max_depth := 2
    )
    FROM worded JOIN sizes ON is_document OR size = least(len(words), 13)
), hits AS (
    SELECT found.doc_id, wanted.item_id, unnest(range(found.start, found.start + found.size)) AS hit
    FROM runs AS found JOIN runs AS wanted USING (phrase)
    WHERE found.is_document AND NOT wanted.is_document
)
SELECT
    doc_id,
    n_words,
    count(DISTINCT hit) AS n_hit,
    count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM worded WHERE is_document)
LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words
"""

# Two distinct lines have edit distance 1 if they match after deleting the same position from both,
# or any position from one of them. Position 0 means no deletion.
DEDUPLICATED_LINES_SQL = r"""
WITH split AS (
    SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents
), lines AS (
    SELECT
        *,
        row_number() OVER (ORDER BY doc_id, line_no) AS place,
        regexp_matches(line, '[^\t-\r\x{85}\p{Z}]') AS is_visible
    FROM (
        SELECT doc_id, unnest(range(len(lines)))::INT AS line_no, unnest(lines) AS line FROM split
    )
), firsts AS (
    SELECT line, min(place) AS first_place FROM lines WHERE is_visible GROUP BY line
), variants AS (
    SELECT first_place, cut, hash(left(line, greatest(cut - 1, 0)) || line[cut + 1 :]) AS variant
    FROM (SELECT *, unnest(range(length(line) + 1)) AS cut FROM firsts WHERE length(line) >= 16)
), near AS (
    SELECT later.first_place
    FROM variants AS later JOIN variants AS earlier USING (variant)
    WHERE earlier.first_place < later.first_place
        AND (earlier.cut = later.cut OR least(earlier.cut, later.cut) = 0)
), judged AS (
    SELECT
        *,
        coalesce(first_place < place, false) AS is_exact,
        place IN (SELECT first_place FROM near) AS is_near
    FROM lines LEFT JOIN firsts USING (line)
)
SELECT
    doc_id,
    coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT (is_exact OR is_near)), '')
        AS text,
    count(*)::INT AS n_lines,
    coalesce(list(line_no ORDER BY line_no) FILTER (is_exact), []) AS exact_lines,
    coalesce(list(line_no ORDER BY line_no) FILTER (is_near), []) AS near_lines
FROM judged
GROUP BY doc_id
"""
