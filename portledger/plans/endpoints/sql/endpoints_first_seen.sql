WITH attempts AS (
    SELECT upper(regexp_replace(regexp_replace(calling_station_id, '^\s+|\s+$', '', 'g'), '[[:punct:]]', '', 'g'))
               AS address,
           id, timestamp, username, device_name, passed
    FROM radius_authentications
)
SELECT * FROM attempts
WHERE regexp_full_match(address, '[0-9A-F]{12}')
QUALIFY row_number() OVER (PARTITION BY address ORDER BY id) = 1
