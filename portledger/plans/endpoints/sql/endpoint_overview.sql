WITH vendors AS (
    SELECT regexp_extract(line, '^\s*(.*?)\s*\s\(base 16\)\s', 1) AS oui,
           arg_max(regexp_extract(line, '\s\(base 16\)\s+(.*?)\s*$', 1), line_no) AS organization
    FROM oui_registry_lines
    WHERE regexp_matches(line, '\s\(base 16\)\s')
    GROUP BY 1
), known AS (
    SELECT *, upper(regexp_replace(mac_address, '^\s+|\s+$|[[:punct:]]', '', 'g')) AS address FROM endpoints_data
), attempts AS (
    SELECT upper(regexp_replace(calling_station_id, '^\s+|\s+$|[[:punct:]]', '', 'g')) AS address,
           count(DISTINCT id) FILTER (passed = 'Pass') AS passes,
           count(DISTINCT id) FILTER (passed = 'Fail') AS failures,
           max(timestamp) AS last_auth, last(device_name ORDER BY timestamp, id) AS last_device
    FROM radius_authentications
    GROUP BY 1
), accounted AS (
    SELECT upper(regexp_replace(calling_station_id, '^\s+|\s+$|[[:punct:]]', '', 'g')) AS address,
           count(DISTINCT acct_session_id) AS session_count
    FROM radius_accounting
    GROUP BY 1
), posture AS (
    SELECT upper(regexp_replace(endpoint_mac_address, '^\s+|\s+$|[[:punct:]]', '', 'g')) AS address,
           last(posture_status ORDER BY timestamp, id) AS posture_status
    FROM posture_assessments
    GROUP BY 1
)
SELECT mac_address, endpoint_policy, organization, coalesce(passes, 0) AS passed, coalesce(failures, 0) AS failed,
       last_auth, last_device, coalesce(session_count, 0) AS sessions, posture_status
FROM known
LEFT JOIN vendors ON oui = address[1:6]
LEFT JOIN attempts USING (address)
LEFT JOIN accounted USING (address)
LEFT JOIN posture USING (address)
