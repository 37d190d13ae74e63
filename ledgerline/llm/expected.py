"""DuckDB reference queries, run on the same tables, for reports with exact expected results."""

BENCHMARK_CONTAMINATION_SQL = r"""
WITH normalised AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (
        SELECT false AS is_item, doc_id AS id, text FROM documents
        UNION ALL SELECT true, item_id, text FROM benchmark
    )
),
item_windows AS (
    SELECT id AS item_id, size, array_to_string(words[start : start + size - 1], ' ') AS passage
    FROM (
        SELECT *, least(len(words), 10) AS size, unnest(range(1, len(words) - size + 2)) AS start
        FROM normalised
        WHERE is_item AND len(words) > 0
    )
),
document_windows AS (
    SELECT id AS doc_id, size, unnest(range(1, len(words) - size + 2)) AS start, unnest([
        array_to_string(words[place : place + size - 1], ' ')
        FOR place IN range(1, len(words) - size + 2)
    ]) AS passage
    FROM (
        SELECT *, unnest((SELECT list(DISTINCT size) FROM item_windows)) AS size
        FROM normalised
        WHERE NOT is_item
    )
),
hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM (
        SELECT doc_id, item_id::VARCHAR AS item, unnest(range(start, start + size)) AS word
        FROM document_windows JOIN item_windows USING (size, passage)
    )
    GROUP BY doc_id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
    hits.doc_id IS NOT NULL AS contaminated
FROM normalised LEFT JOIN hits ON hits.doc_id = id
WHERE NOT is_item
"""

REPEATED_PASSAGE_REMOVAL_SQL = r"""
WITH words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM documents)
),
windows AS (
    SELECT *, string_agg(word, ' ') OVER onward AS passage, count(*) OVER onward = 35 AS is_whole
    FROM words
    WINDOW onward AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
),
judged AS (
    SELECT doc_id, word, place, is_whole AND count(*) OVER (PARTITION BY passage) > 1 AS repeats
    FROM windows
),
covered AS (
    SELECT *, bool_or(repeats) OVER covering AS removed
    FROM judged
    WINDOW covering AS (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING)
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
"""
