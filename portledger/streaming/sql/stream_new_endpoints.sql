WITH vendors AS (
    SELECT regexp_extract(line, '^\s*(.*?)\s*\s\(base 16\)\s', 1) AS oui,
           arg_max(regexp_extract(line, '\s\(base 16\)\s+(.*?)\s*$', 1), line_no) AS organization
    FROM oui_registry_lines
    WHERE regexp_matches(line, '\s\(base 16\)\s')
    GROUP BY 1
), feed AS (
    SELECT mac_address AS mac, if(mac_address[2] IN ('a', 'e'), 'true', 'false') AS random,
           strftime(create_time, '%Y-%m-%d %H:%M:%S') AS created, endpoint_ip, endpoint_policy, matched_value AS cf,
           prefix AS oui, coalesce(organization, 'Unknown') AS ieee_oui_org
    FROM (
        SELECT *, upper(regexp_replace(mac_address, '^\s+|\s+$|[[:punct:]]', '', 'g'))[1:6] AS prefix FROM endpoints_data
    )
    LEFT JOIN vendors ON vendors.oui = prefix
    WHERE create_time >= TIMESTAMP '2024-01-01' AND mac_address[2] NOT IN ('2', '6', 'A', 'E')
)
SELECT * FROM feed
