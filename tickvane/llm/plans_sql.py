"""DuckDB reference SQL for the corpus queries that can be expressed in SQL."""

BENCHMARK_OVERLAP = r"""
WITH texts AS (
    SELECT 'document' AS side, doc_id AS id, text FROM documents
    UNION ALL SELECT 'item', item_id, text FROM benchmark
), split AS (
    SELECT side, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), placed AS (
    SELECT side, id, len(words) AS total, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), runs AS (
    SELECT side, id, total, place,
        list(word) OVER (PARTITION BY side, id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS run
    FROM placed
), windows AS (
    SELECT DISTINCT id::VARCHAR AS item_id, run FROM runs WHERE side = 'item' AND len(run) = least(total, 10)
), candidates AS (
    SELECT id, place, run[:size] AS run
    FROM runs, (SELECT DISTINCT len(run) AS size FROM windows) WHERE side = 'document' AND size <= len(run)
), hits AS (
    SELECT id, item_id, unnest(range(place, place + len(run))) AS place FROM candidates JOIN windows USING (run)
), found AS (
    SELECT id, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM hits GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256, found.id IS NOT NULL AS contaminated
FROM split LEFT JOIN found USING (id) WHERE side = 'document'
"""
