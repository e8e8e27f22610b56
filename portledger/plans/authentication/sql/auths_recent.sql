SELECT strftime(a.timestamp, '%Y-%m-%d %H:%M:%S') AS "timestamp", calling_station_id, username, device_name,
       node_name, policy_set_name, access_service, authentication_method AS auth_method,
       authentication_protocol AS auth_protocol, authorization_rule AS authz_rule,
       authorization_profiles AS authz_profiles, response_time
FROM radius_authentications a
WHERE a.timestamp > TIMESTAMP '2024-01-30 23:59:59' - INTERVAL 1 HOUR
