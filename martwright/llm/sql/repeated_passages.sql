WITH texts AS (
    SELECT doc_id, encode(coalesce(text, '')) AS data FROM documents
), places AS (
    SELECT doc_id, place, data[place : place + 49] AS passage
    FROM (SELECT *, unnest(range(1, octet_length(data) + 1)) AS place FROM texts)
), matches AS (
    SELECT *, octet_length(passage) = 50 AND min(doc_id) OVER (PARTITION BY passage) < doc_id AS matched FROM places
), bytes AS (
    SELECT doc_id, place, passage[1 : 1] AS byte,
        bool_or(matched) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS removed
    FROM matches
), runs AS (
    SELECT *, removed AND NOT lag(removed, 1, false) OVER (PARTITION BY doc_id ORDER BY place) AS opens FROM bytes
)
SELECT doc_id, count(place) AS n_bytes, count(*) FILTER (removed) AS n_removed, count(*) FILTER (opens) AS n_spans,
    sha256(unhex(coalesce(string_agg(hex(byte), '' ORDER BY place) FILTER (NOT removed), ''))) AS kept_sha256
FROM texts LEFT JOIN runs USING (doc_id) GROUP BY doc_id
