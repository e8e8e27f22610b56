SELECT strftime(a.timestamp, '%Y-%m-%d %H:%M:%S') AS "timestamp", calling_station_id, username, failure_reason,
       device_name, nas_port_id, nas_port_type, response_time, policy_set_name, node_name
FROM radius_authentications a
WHERE username = 'INVALID'
ORDER BY a.timestamp DESC, id DESC
LIMIT 50
