WITH spellings (view_name, id, raw, grouping_pattern, separator) AS (
    SELECT 'radius_accounting', id, calling_station_id, '..', '-' FROM radius_accounting
    UNION ALL SELECT 'radius_authentications', id, orig_calling_station_id, '..', ':' FROM radius_authentications
    UNION ALL SELECT 'posture_assessments', id, endpoint_mac_address, '....', '.' FROM posture_assessments
    UNION ALL SELECT 'profiled_endpoints_summary', id, endpoint_id, '.+', '' FROM profiled_endpoints_summary
)
SELECT view_name, id,
       CASE WHEN length(raw) IN (12, 14, 17) AND regexp_full_match(raw, '[[:xdigit:]]([:.-]*[[:xdigit:]]){11}')
            THEN replace(
                array_to_string(regexp_extract_all(upper(translate(raw, ':.-', '')), grouping_pattern), ' '),
                ' ', separator
            )
            ELSE raw END AS mac
FROM spellings
