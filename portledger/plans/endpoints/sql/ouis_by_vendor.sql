WITH vendors AS (
    SELECT regexp_extract(line, '^\s*(.*?)\s*\s\(base 16\)\s', 1) AS oui,
           arg_max(regexp_extract(line, '\s\(base 16\)\s+(.*?)\s*$', 1), line_no) AS organization
    FROM oui_registry_lines
    WHERE regexp_matches(line, '\s\(base 16\)\s')
    GROUP BY 1
)
SELECT organization, list_sort(list(DISTINCT oui)) AS ouis, count(DISTINCT oui) AS oui_count,
       count(mac_address) AS endpoints
FROM vendors
LEFT JOIN endpoints_data ON oui = upper(regexp_replace(mac_address, '^\s+|\s+$|[[:punct:]]', '', 'g'))[1:6]
WHERE regexp_matches(organization, 'radio|optics', 'i')
GROUP BY 1
