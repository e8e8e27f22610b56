WITH vendors AS (
    SELECT regexp_extract(line, '^\s*(.*?)\s*\s\(base 16\)\s', 1) AS oui,
           arg_max(regexp_extract(line, '\s\(base 16\)\s+(.*?)\s*$', 1), line_no) AS organization
    FROM oui_registry_lines
    WHERE regexp_matches(line, '\s\(base 16\)\s')
    GROUP BY 1
), spellings AS (
    SELECT DISTINCT orig_calling_station_id AS raw,
           upper(regexp_replace(orig_calling_station_id, '^\s+|\s+$|[[:punct:]]', '', 'g')) AS n
    FROM radius_authentications
    WHERE orig_calling_station_id IS NOT NULL
)
SELECT raw, n AS normalized, n[1:6] AS oui, n[7:] AS nic, regexp_full_match(raw, '[[:xdigit:]]*') AS is_hex,
       length(raw) IN (12, 14, 17) AND regexp_full_match(raw, '[[:xdigit:]][[:xdigit:]:.-]*[[:xdigit:]]')
           AND length(regexp_replace(raw, '[:.-]', '', 'g')) = 12 AS is_mac,
       regexp_matches(raw, '^.[26AaEe]') AS is_random,
       concat_ws('-', n[1:2], n[3:4], n[5:6], n[7:8], n[9:10], n[11:12]) AS ieee,
       concat_ws('.', n[1:4], n[5:8], n[9:12]) AS dotted, organization
FROM spellings LEFT JOIN vendors ON vendors.oui = n[1:6]
