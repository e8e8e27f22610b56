WITH vendors AS (
    SELECT regexp_extract(line, '^\s*(.*?)\s*\s\(base 16\)\s', 1) AS oui,
           arg_max(regexp_extract(line, '\s\(base 16\)\s+(.*?)\s*$', 1), line_no) AS organization
    FROM oui_registry_lines
    WHERE regexp_matches(line, '\s\(base 16\)\s')
    GROUP BY 1
)
SELECT * FROM vendors
