SELECT acct_session_id, count(*) AS logs,
       CASE max(syslog_message_code) WHEN 3000 THEN '▷' WHEN 3001 THEN '□' WHEN 3002 THEN '⧖'
            WHEN 3003 THEN '⏻' WHEN 3004 THEN '⏼' ELSE '?' END AS status,
       strftime(min(timestamp), '%Y-%m-%d %H:%M:%S') AS started,
       min(syslog_message_code) AS code_min, max(syslog_message_code) AS code_max,
       strftime(max(timestamp), '%Y-%m-%d %H:%M:%S') AS updated,
       max(calling_station_id) AS mac, max(acct_session_time) AS session_time
FROM radius_accounting
WHERE timestamp > TIMESTAMP '2024-01-30 23:59:59' - INTERVAL 1 DAY
GROUP BY acct_session_id
ORDER BY min(timestamp) DESC, acct_session_id NULLS LAST
LIMIT 20
