SELECT calling_station_id AS mac, id, timestamp, passed, failure_reason, username, device_name, location,
       endpoint_profile
FROM radius_authentications
WHERE calling_station_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY calling_station_id ORDER BY timestamp DESC, id DESC) = 1
    AND timestamp < TIMESTAMP '2024-01-30 23:59:59' - INTERVAL 30 DAY
