WITH lines AS MATERIALIZED (
    SELECT doc_id, unnest(all_lines) AS line, generate_subscripts(all_lines, 1) AS number
    FROM (SELECT doc_id, string_split(text, chr(10)) AS all_lines FROM documents)
), windows AS (
    SELECT doc_id, number AS first_line, max(number) OVER three AS last_line, list(bare) OVER three AS content
    FROM (SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS bare FROM lines)
    WHERE bare <> ''
    WINDOW three AS (PARTITION BY doc_id ORDER BY number ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING)
), later AS (
    SELECT * FROM windows
    WHERE len(content) = 3
    QUALIFY row_number() OVER (PARTITION BY content ORDER BY doc_id, first_line) > 1
), remaining AS (
    SELECT lines.doc_id, string_agg(line, chr(10) ORDER BY number) AS rest, count(*) AS n_left
    FROM lines ANTI JOIN later ON later.doc_id = lines.doc_id AND number BETWEEN first_line AND last_line
    GROUP BY ALL
)
SELECT doc_id, if(text IS NULL, NULL, coalesce(rest, '')) AS text,
       coalesce(len(string_split(documents.text, chr(10))), 0) AS n_lines,
       n_lines - coalesce(n_left, 0) AS n_removed_lines
FROM documents LEFT JOIN remaining USING (doc_id)
