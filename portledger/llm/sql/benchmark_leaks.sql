WITH texts (is_item, id, text) AS (
    SELECT false, doc_id, text FROM documents UNION SELECT true, item_id, text FROM benchmark
), split AS (
    SELECT is_item, id, regexp_extract_all(lower(text), '[\p{L}\p{M}\p{N}]+') AS words FROM texts
), widths AS (
    SELECT DISTINCT least(len(words), 5) AS width FROM split WHERE is_item AND len(words) > 0
), shingles AS MATERIALIZED (
    SELECT DISTINCT is_item, id,
           unnest([array_to_string(words[n:n + width - 1], ' ') FOR n IN range(1, len(words) - width + 2)]) AS shingle
    FROM split, widths
    WHERE len(words) >= width AND (NOT is_item OR width = least(len(words), 5))
), items AS (
    SELECT id AS item_id, shingle, count(*) OVER (PARTITION BY id) AS item_shingles FROM shingles WHERE is_item
)
SELECT id AS doc_id, item_id, item_shingles, count(*) AS shared_shingles, count(*) / item_shingles AS containment
FROM shingles JOIN items USING (shingle)
WHERE NOT is_item
GROUP BY id, item_id, item_shingles
HAVING 100 * count(*) >= 80 * item_shingles
