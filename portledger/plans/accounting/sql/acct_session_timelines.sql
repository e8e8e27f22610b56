SELECT acct_session_id,
       CAST(row_number() OVER (PARTITION BY acct_session_id ORDER BY timestamp, id) AS INTEGER) AS "position",
       CASE syslog_message_code WHEN 3000 THEN '▷' WHEN 3001 THEN '□' WHEN 3002 THEN '⧖'
            ELSE if(timestamp < TIMESTAMP '2024-01-30 23:59:59' - INTERVAL 1 DAY, '!', '▷') END AS state,
       timestamp, syslog_message_code AS msg_code, acct_status_type AS status_type,
       acct_session_time AS session_time, acct_terminate_cause AS termination,
       coalesce(acct_session_time, 0) AS duration, calling_station_id AS mac, username,
       device_name AS device, response_time AS resp_ms
FROM radius_accounting
WHERE acct_session_id IS NOT NULL
QUALIFY "position" <= 50
