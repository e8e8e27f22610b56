WITH split AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id,
           unnest([array_to_string(words[n:n + 4], ' ') FOR n IN range(1, greatest(len(words) - 3, 2))]) AS shingle
    FROM split
    WHERE len(words) > 0
), sizes AS MATERIALIZED (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT a.doc_id AS a, b.doc_id AS b, count(*) AS overlap
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY ALL
), links AS MATERIALIZED (
    SELECT a, b
    FROM shared JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * overlap >= 80 * (x.n_shingles + y.n_shingles - overlap)
), components AS (
    WITH RECURSIVE reached (doc_id, origin) AS (
        SELECT doc_id, doc_id FROM sizes
        UNION SELECT b, origin FROM reached JOIN links ON a = doc_id AND origin < b
    )
    SELECT doc_id, min(origin) AS component_id FROM reached GROUP BY doc_id
)
SELECT doc_id, n_shingles, component_id, (SELECT count(*) FROM links WHERE a = doc_id) AS n_links
FROM sizes JOIN components USING (doc_id)
