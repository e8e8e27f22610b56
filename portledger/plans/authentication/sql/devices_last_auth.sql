SELECT nas_ip_address, device_name, date_trunc('second', max(timestamp)) AS last_auth,
       round(date_diff('second', last_auth, TIMESTAMP '2024-01-30 23:59:59') / 864) / 100 AS inactive_days,
       max(calling_station_id) AS mac, max(username) AS username, max(endpoint_profile) AS endpoint_profile,
       max(security_group) AS sgt, max(authentication_method) AS auth_method, max(passed) AS passed
FROM radius_authentications
GROUP BY 1, 2
