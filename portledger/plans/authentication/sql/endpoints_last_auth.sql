SELECT calling_station_id AS mac, CASE WHEN regexp_matches(calling_station_id, '^.[26AaEe]') THEN '✔' END AS random,
       strftime(max(timestamp), '%Y-%m-%d %H:%M:%S') AS "timestamp", max(location) AS location,
       max(username) AS username, max(endpoint_profile) AS endpoint_profile, max(security_group) AS sgt,
       max(device_name) AS device_name, max(framed_ip_address) AS ipv4, max(passed) AS passed
FROM radius_authentications
GROUP BY 1
