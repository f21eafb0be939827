WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark
    UNION ALL
    SELECT false, doc_id, text FROM documents
), split AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), tails AS (
    SELECT is_item, id, place, size,
        list(word) OVER (PARTITION BY is_item, id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS tail
    FROM (SELECT DISTINCT is_item, id, len(words) AS size, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split)
), windows AS (
    SELECT id AS item_id, len(tail) AS width, array_to_string(tail, ' ') AS phrase
    FROM tails WHERE is_item AND len(tail) = least(size, 10)
), phrases AS (
    SELECT id, place, array_to_string(tail[:width], ' ') AS phrase
    FROM (SELECT *, unnest((SELECT list(DISTINCT width) FROM windows)) AS width FROM tails WHERE NOT is_item)
), hits AS (
    SELECT id, count(DISTINCT hit) AS n_hit, list_sort(list(DISTINCT item_id::VARCHAR)) AS items
    FROM (SELECT id, item_id, unnest(range(place, place + width)) AS hit FROM phrases JOIN windows USING (phrase))
    GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM split LEFT JOIN hits USING (id) WHERE NOT is_item
