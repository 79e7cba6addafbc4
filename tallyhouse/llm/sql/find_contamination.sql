-- Joins every window of every document to the benchmark's windows as text.
WITH texts AS (
    SELECT doc_id, NULL AS item_id, text FROM documents
    UNION ALL
    SELECT NULL, item_id::VARCHAR, text FROM benchmark
), worded AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM texts
), widths AS (
    SELECT DISTINCT least(len(words), 10) AS width FROM worded WHERE item_id IS NOT NULL AND len(words) > 0
), passages AS (
    SELECT doc_id, item_id, width, unnest(range(1, len(words) - width + 2)) AS first_word,
        unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS passage
    FROM worded JOIN widths ON item_id IS NULL OR width = least(len(words), 10)
), hit_words AS (
    SELECT found.doc_id, items.item_id, unnest(range(found.first_word, found.first_word + found.width)) AS word
    FROM passages AS found JOIN passages AS items USING (passage)
    WHERE found.item_id IS NULL AND items.item_id IS NOT NULL
)
SELECT doc_id, any_value(len(words)) AS n_words, count(DISTINCT word) AS n_hit,
    count(DISTINCT hit_words.item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT hit_words.item_id, ',' ORDER BY hit_words.item_id), '')) AS items_sha256,
    count(word) > 0 AS contaminated
FROM worded LEFT JOIN hit_words USING (doc_id)
WHERE worded.item_id IS NULL
GROUP BY doc_id
