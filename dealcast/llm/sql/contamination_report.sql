WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, id, is_item, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words, len(words) AS n_words
    FROM (
        SELECT doc_id AS id, false AS is_item, text FROM documents
        UNION ALL SELECT item_id, true, text FROM benchmark
    )
),
following AS (
    SELECT *, list(word) OVER (PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS next_words
    FROM (SELECT row_no, id, is_item, n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
),
widths AS (SELECT DISTINCT least(n_words, 13) AS width FROM texts WHERE is_item AND n_words > 0),
windows AS (
    SELECT row_no, id, is_item, place, width, next_words[1:width] AS phrase
    FROM following JOIN widths ON width <= len(next_words) WHERE NOT is_item OR width = least(n_words, 13)
),
hits AS (
    SELECT doc.row_no, item.id::VARCHAR AS item_id, unnest(range(doc.place, doc.place + doc.width)) AS place
    FROM windows doc JOIN windows item USING (phrase) WHERE item.is_item AND NOT doc.is_item
)
SELECT id AS doc_id, n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM texts LEFT JOIN hits USING (row_no) WHERE NOT is_item GROUP BY row_no, id, n_words
