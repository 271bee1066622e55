WITH texts AS (
    SELECT
        doc_id,
        item_id,
        regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
        ) AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id, text FROM benchmark)
),
item_windows AS (
    SELECT item_id, least(len(words), 13) AS width,
        unnest([array_to_string(words[i:i + 12], ' ') FOR i IN range(1, greatest(2, len(words) - 11))]) AS phrase
    FROM texts
    WHERE doc_id IS NULL AND len(words) > 0
),
document_windows AS (
    SELECT doc_id, width, unnest(range(1, len(words) - width + 2)) AS start,
        unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS phrase
    FROM texts, (SELECT DISTINCT width FROM item_windows)
    WHERE doc_id IS NOT NULL
),
hit_words AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(start, start + width)) AS word
    FROM document_windows JOIN item_windows USING (width, phrase)
),
hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM hit_words
    GROUP BY doc_id
)
SELECT
    doc_id,
    len(words) AS n_words,
    coalesce(n_hit, 0) AS n_hit,
    coalesce(n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256,
    coalesce(20 * n_hit >= len(words), false) AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
WHERE doc_id IS NOT NULL
