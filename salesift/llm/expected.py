"""Independent reference implementations of two queries, in DuckDB SQL over the input tables."""

REPEATED_PASSAGES = r"""
WITH words AS (
    SELECT doc_id, unnest(split) AS word, generate_subscripts(split, 1) AS place
    FROM (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS split FROM documents)
), windows AS (
    SELECT *, list(word) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING
    ) AS run
    FROM words
), judged AS (
    SELECT *, len(run) = 13 AND doc_id > min(doc_id) OVER (PARTITION BY run) AS repeats FROM windows
), covered AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS gone
    FROM judged
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (gone) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
"""

BENCHMARK_CONTAMINATION = r"""
WITH texts AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id, text FROM benchmark)
), placed AS (
    SELECT *, list(word) OVER (
        PARTITION BY serial ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING
    ) AS run
    FROM (
        SELECT serial, doc_id, item_id, unnest(words) AS word,
               generate_subscripts(words, 1) AS place
        FROM (SELECT *, row_number() OVER () AS serial FROM texts)
    )
), windows AS (
    FROM placed WHERE doc_id IS NULL AND (place = 1 OR len(run) = 13)
), probes AS (
    SELECT doc_id, place, run[:unnest((SELECT list(DISTINCT len(run)) FROM windows))] AS run
    FROM placed WHERE doc_id IS NOT NULL
), hits AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit,
           list_sort(list_distinct(list(item_id::VARCHAR))) AS items
    FROM (
        SELECT probes.doc_id, item_id, probes.place + unnest(range(len(run))) AS place
        FROM probes JOIN windows USING (run)
    )
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(hits.n_hit, 0) AS n_hit,
       coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
WHERE doc_id IS NOT NULL
"""
