"""DuckDB reference queries for the corpus jobs that can be expressed in SQL."""

BENCHMARK_OVERLAPS = r"""
WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark UNION ALL SELECT false, doc_id, text FROM documents
), split AS MATERIALIZED (
    SELECT is_item, id, row_number() OVER () AS number, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), lengths AS (
    SELECT DISTINCT least(len(words), 10) AS length FROM split WHERE is_item AND len(words) > 0
), runs AS MATERIALIZED (
    SELECT is_item, id, number, length, unnest(range(len(words) - length + 1)) AS start,
        unnest([array_to_string(words[i + 1 : i + length], ' ') FOR i IN range(len(words) - length + 1)]) AS run
    FROM split JOIN lengths ON NOT is_item OR length = least(len(words), 10)
), hits AS (
    SELECT own.number, item.id::VARCHAR AS item, unnest(range(own.start, own.start + own.length)) AS position
    FROM (FROM runs WHERE NOT is_item) own JOIN (FROM runs WHERE is_item) item USING (run)
), found AS (
    SELECT number, count(DISTINCT position) AS n_hit, count(DISTINCT item) AS n_items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM hits GROUP BY number
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256, found.number IS NOT NULL AS contaminated
FROM split LEFT JOIN found ON split.number = found.number WHERE NOT is_item
"""
