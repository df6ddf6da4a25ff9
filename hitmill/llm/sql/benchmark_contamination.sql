WITH texts AS (
    SELECT doc_id, NULL AS item_id, text FROM documents
    UNION ALL SELECT NULL, item_id::VARCHAR, text FROM benchmark),
listed AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts),
placed AS (
    SELECT row_id, doc_id, item_id, least(len(words), 13) AS width,
        generate_subscripts(words, 1) AS place, unnest(words) AS word
    FROM listed),
ahead AS (
    SELECT *, list(word) OVER (
        PARTITION BY row_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS next_words
    FROM placed),
windows AS (SELECT * FROM ahead WHERE doc_id IS NULL AND len(next_words) = width),
phrases AS (
    SELECT doc_id, place, next_words[1:widths.width] AS phrase
    FROM ahead JOIN (SELECT DISTINCT width FROM windows) widths ON widths.width <= len(next_words)
    WHERE doc_id IS NOT NULL),
hits AS (
    SELECT p.doc_id, w.item_id, unnest(range(p.place, p.place + w.width)) AS place
    FROM phrases p JOIN windows w ON p.phrase = w.next_words)
SELECT doc_id, any_value(len(words)) AS n_words, count(DISTINCT place) AS n_hit,
    count(DISTINCT hits.item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT hits.item_id, ',' ORDER BY hits.item_id), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM listed LEFT JOIN hits USING (doc_id)
WHERE doc_id IS NOT NULL
GROUP BY doc_id
