SELECT acct_session_id, min(timestamp) AS started, max(timestamp) AS updated,
       updated < TIMESTAMP '2024-01-30 23:59:59' - INTERVAL 1 DAY AS ghosted,
       coalesce(max(acct_session_time),
                date_diff('second', date_trunc('second', started), TIMESTAMP '2024-01-30 23:59:59')) AS duration,
       max(calling_station_id) AS mac, max(username) AS username, max(device_name) AS device_name
FROM radius_accounting
WHERE acct_session_id IS NOT NULL AND syslog_message_code IN (3000, 3001, 3002)
GROUP BY acct_session_id
HAVING bool_or(syslog_message_code = 3000) AND NOT bool_or(syslog_message_code = 3001)
   AND updated > TIMESTAMP '2024-01-30 23:59:59' - INTERVAL 5 DAY
