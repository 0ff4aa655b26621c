WITH texts AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id::VARCHAR AS item_id, text FROM benchmark)
), item_starts AS (
    SELECT item_id, words, least(len(words), 10) AS size, unnest(range(1, len(words) - size + 2)) AS start
    FROM texts WHERE doc_id IS NULL AND len(words) > 0
), document_starts AS (
    SELECT doc_id, words, size, unnest(range(1, len(words) - size + 2)) AS start
    FROM texts, (SELECT DISTINCT size FROM item_starts) WHERE doc_id IS NOT NULL
), hits AS (
    SELECT doc_id, item_id, unnest(range(start, start + size)) AS place
    FROM (SELECT doc_id, start, size, words[start : start + size - 1] AS passage FROM document_starts)
    JOIN (SELECT item_id, words[start : start + size - 1] AS passage FROM item_starts) USING (passage)
)
SELECT doc_id, n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256, n_hit > 0 AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM texts WHERE doc_id IS NOT NULL) LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words
