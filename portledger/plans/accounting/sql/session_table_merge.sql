SELECT acct_session_id, min(timestamp) AS started, max(timestamp) AS updated,
       min(timestamp) FILTER (syslog_message_code = 3001) AS stopped_at,
       bool_or(syslog_message_code = 3000) AS has_start, count(DISTINCT id) AS events,
       coalesce(max(acct_session_time), 0) AS session_time, max(calling_station_id) AS mac,
       max(username) AS username, max(device_name) AS device_name
FROM radius_accounting
WHERE acct_session_id IS NOT NULL AND syslog_message_code IN (3000, 3001, 3002)
GROUP BY acct_session_id
