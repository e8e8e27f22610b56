WITH known AS (
    SELECT *, upper(regexp_replace(mac_address, '^\s+|\s+$|[[:punct:]]', '', 'g')) AS address FROM endpoints_data
), attempts AS (
    SELECT *, upper(regexp_replace(calling_station_id, '^\s+|\s+$|[[:punct:]]', '', 'g')) AS address
    FROM radius_authentications
), accounted AS (
    SELECT upper(regexp_replace(calling_station_id, '^\s+|\s+$|[[:punct:]]', '', 'g')) AS address FROM radius_accounting
)
SELECT mac_address, endpoint_policy, create_time,
       EXISTS (FROM attempts WHERE attempts.address = known.address) AS attempted,
       EXISTS (FROM accounted WHERE accounted.address = known.address) AS has_accounting,
       coalesce(create_time < (SELECT min(timestamp) FROM attempts), true) AS predates_log
FROM known
WHERE NOT EXISTS (FROM attempts WHERE attempts.address = known.address AND passed = 'Pass')
