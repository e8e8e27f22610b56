SELECT strftime(a.timestamp, '%Y-%m-%d %H:%M:%S') AS "timestamp", a.acct_session_id AS session_id,
       a.acct_status_type AS status, a.syslog_message_code AS code, a.acct_session_time AS duration,
       a.calling_station_id, a.username, a.acct_terminate_cause AS termination, a.device_name
FROM radius_accounting a
WHERE a.acct_status_type = 'Stop' AND CAST(a.timestamp AS DATE) = DATE '2024-01-30'
ORDER BY a.timestamp DESC, a.id DESC
LIMIT 10
