SELECT username,
       count(*) FILTER (a.passed = 'Pass') AS passed, count(*) FILTER (a.passed = 'Fail') AS failed,
       count(*) AS total, strftime(max(timestamp), '%Y-%m-%d %H:%M:%S') AS last_auth
FROM radius_authentications a
WHERE timestamp > TIMESTAMP '2024-01-30 23:59:59' - INTERVAL 1 DAY
GROUP BY 1
