SELECT security_group, calling_station_id, max(framed_ip_address) AS ipv4, max(username) AS username,
       max(a.timestamp) AS "timestamp", max(a.passed) AS passed
FROM radius_authentications a
WHERE a.passed = 'Pass'
GROUP BY 1, 2
ORDER BY 1 NULLS LAST, 5 DESC, 2 NULLS LAST
LIMIT 10
