WITH split AS (
    SELECT is_item, id, regexp_extract_all(
        translate(ifnull(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (
        SELECT false AS is_item, doc_id AS id, text FROM documents
        UNION ALL SELECT true, item_id, text FROM benchmark
    )
),
runs AS MATERIALIZED (
    SELECT is_item, id, place, total,
        list(word) OVER (PARTITION BY is_item, id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS run
    FROM (
        SELECT is_item, id, len(words) AS total, unnest(words) AS word, generate_subscripts(words, 1) AS place
        FROM split
    )
),
item_windows AS (
    SELECT id AS item_id, run AS wanted FROM runs WHERE is_item AND len(run) = least(total, 10)
),
hit_words AS (
    SELECT id, item_id::VARCHAR AS item_id, unnest(range(place, place + width)) AS hit
    FROM runs, (SELECT DISTINCT len(wanted) AS width FROM item_windows)
    JOIN item_windows ON wanted = run[:width] AND len(wanted) = width
    WHERE NOT is_item
)
SELECT id AS doc_id, any_value(len(words)) AS n_words, count(DISTINCT hit) AS n_hit, count(DISTINCT item_id) AS n_items,
    sha256(ifnull(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256, n_hit > 0 AS contaminated
FROM split
LEFT JOIN hit_words USING (id)
WHERE NOT is_item
GROUP BY id
