SELECT strftime(a.timestamp, '%Y-%m-%d %H:%M:%S') AS "timestamp", calling_station_id, username, device_name,
       policy_set_name, access_service, authentication_method AS auth_method,
       if(length(a.failure_reason) > 40, left(a.failure_reason, 39) || '⋯', a.failure_reason) AS failure_reason
FROM radius_authentications a
WHERE a.failure_reason LIKE '22056%' AND a.timestamp > TIMESTAMP '2024-01-30 23:59:59' - INTERVAL 30 DAY
