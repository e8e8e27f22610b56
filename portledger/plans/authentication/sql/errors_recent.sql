SELECT strftime(a.timestamp, '%Y-%m-%d %H:%M:%S') AS "timestamp", calling_station_id AS mac, username,
       device_name AS device, nas_ip_address, nullif(substr(device_type, 18), '') AS device_ndg,
       nullif(substr(a.location, 15), '') AS location, nas_port_type, authentication_method AS authn_method,
       authentication_protocol AS authn_protocol,
       TRY_CAST(regexp_extract(a.failure_reason, '^([0-9]{1,9})([^0-9]|$)', 1) AS INTEGER) AS code,
       access_service AS allowed_protocols, service_type,
       if(length(a.failure_reason) > 50, left(a.failure_reason, 49) || '⋯', a.failure_reason) AS failure_reason
FROM radius_authentications a
WHERE passed = 'Fail' AND a.timestamp > TIMESTAMP '2024-01-30 23:59:59' - INTERVAL 1 DAY
