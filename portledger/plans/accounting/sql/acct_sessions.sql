SELECT acct_session_id,
       CASE WHEN max(syslog_message_code) = 3001 THEN '□'
            WHEN max(timestamp) < TIMESTAMP '2024-01-30 23:59:59' - INTERVAL 1 DAY THEN '!'
            WHEN max(syslog_message_code) = 3002 THEN '⧖'
            ELSE '▷' END AS state,
       strftime(min(timestamp), '%Y-%m-%d %H:%M:%S') AS started,
       strftime(max(timestamp), '%Y-%m-%d %H:%M:%S') AS updated,
       max(syslog_message_code) AS code, count(*) AS num, coalesce(max(acct_session_time), 0) AS "time",
       max(calling_station_id) AS mac, max(username) AS username, max(acct_terminate_cause) AS termination,
       max(device_name) AS device_name, max(response_time) AS resp_ms
FROM radius_accounting
WHERE syslog_message_code NOT IN (3003, 3004)
GROUP BY acct_session_id
