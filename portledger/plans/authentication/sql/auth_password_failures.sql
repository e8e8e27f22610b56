SELECT username, nas_port_type, failure_reason, count(*) AS total,
       strftime(max(timestamp), '%Y-%m-%d %H:%M:%S') AS last_failed
FROM radius_authentications
WHERE failure_reason LIKE '%password%'
GROUP BY ALL
