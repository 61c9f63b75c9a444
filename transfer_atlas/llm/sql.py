"""DuckDB reference SQL used to validate the results of three of the named queries."""

EXACT_DUPLICATE_GROUPS = r"""
WITH texts AS (
    SELECT doc_id, length(coalesce(text, '')) AS size,
        regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS normalised
    FROM documents
)
SELECT doc_id,
    first(doc_id) OVER (PARTITION BY normalised ORDER BY size DESC, doc_id) AS keep_id,
    count(*) OVER (PARTITION BY normalised) AS group_size,
    doc_id = keep_id AS kept,
    sha256(normalised) AS text_sha256
FROM texts
"""

FREQUENT_LINE_REMOVAL = r"""
WITH split AS (
    SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents
), lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place FROM split
), keyed AS (
    SELECT *, translate(
        regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    ) AS key
    FROM lines
), judged AS (
    SELECT *, length(key) >= 40 AND count(DISTINCT doc_id) OVER (PARTITION BY key) >= 5
        AND doc_id < max(doc_id) OVER (PARTITION BY key) AS dropped
    FROM keyed
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), ''))
        AS kept_sha256
FROM judged
GROUP BY doc_id
"""

BENCHMARK_CONTAMINATION = r"""
WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (
        SELECT false AS is_item, doc_id AS id, text FROM documents
        UNION SELECT true, item_id, text FROM benchmark
    )
), sizes AS (
    SELECT list(DISTINCT least(len(words), 13)) AS sizes FROM texts WHERE is_item AND len(words) > 0
), sized AS (
    SELECT *, unnest(if(is_item, [least(len(words), 13)], (FROM sizes))) AS size
    FROM texts WHERE len(words) > 0
), windows AS (
    SELECT is_item, id, size, unnest(range(1, len(words) - size + 2)) AS start,
        unnest([array_to_string(words[i:i + size - 1], ' ')
                FOR i IN range(1, len(words) - size + 2)]) AS gram
    FROM sized
), hits AS (
    SELECT d.id, i.id::VARCHAR AS item, unnest(range(d.start, d.start + d.size)) AS word
    FROM windows d JOIN windows i ON d.gram = i.gram AND i.is_item AND NOT d.is_item
), totals AS (
    SELECT id, count(DISTINCT word) AS hit, count(DISTINCT item) AS items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS listed
    FROM hits GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(hit, 0) AS n_hit,
    coalesce(items, 0) AS n_items, sha256(coalesce(listed, '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM texts LEFT JOIN totals USING (id)
WHERE NOT is_item
"""
