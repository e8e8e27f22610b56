WITH vendors AS (
    SELECT regexp_extract(line, '^\s*(.*?)\s*\s\(base 16\)\s', 1) AS oui,
           arg_max(regexp_extract(line, '\s\(base 16\)\s+(.*?)\s*$', 1), line_no) AS organization
    FROM oui_registry_lines
    WHERE regexp_matches(line, '\s\(base 16\)\s')
    GROUP BY 1
)
SELECT mac_address, if(mac_address[2] IN ('a', 'e'), 'true', 'false') AS is_random,
       strftime(create_time, '%Y-%m-%d %H:%M:%S') AS created, endpoint_policy, matched_value AS cf, oui,
       organization AS ieee_oui_org
FROM endpoints_data JOIN vendors ON oui = upper(regexp_replace(mac_address, '^\s+|\s+$|[[:punct:]]', '', 'g'))[1:6]
WHERE endpoint_policy = 'Unknown' AND mac_address[2] NOT IN ('2', '6', 'A', 'E') AND organization <> ''
