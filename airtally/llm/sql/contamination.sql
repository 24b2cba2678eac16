WITH item_words AS (
    SELECT item_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM benchmark
), document_words AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), windows AS (
    SELECT item_id, least(len(words), 13) AS width, unnest(
        [array_to_string(words[i:i + 12], ' ') FOR i IN range(1, greatest(len(words) - 11, 2))]
    ) AS passage
    FROM item_words
    WHERE len(words) > 0
), passages AS (
    SELECT doc_id, width, unnest(range(1, len(words) - width + 2)) AS place, unnest(
        [array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]
    ) AS passage
    FROM document_words, (SELECT DISTINCT width FROM windows)
), hit_words AS (
    SELECT doc_id, item_id::VARCHAR AS item_id, unnest(range(place, place + width)) AS word
    FROM passages JOIN windows USING (passage, width)
), hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM hit_words
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256,
    coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM document_words LEFT JOIN hits USING (doc_id)
