SELECT strftime(timestamp, '%Y-%m-%d %H:%M:%S') AS "timestamp", acct_session_id AS session_id,
       CASE syslog_message_code WHEN 3000 THEN '▷' WHEN 3001 THEN '□' WHEN 3002 THEN '⧖'
            WHEN 3003 THEN '⏻' WHEN 3004 THEN '⏼' ELSE '?' END AS status,
       syslog_message_code AS code, acct_status_type AS "type", acct_session_time AS "time",
       calling_station_id AS mac
FROM radius_accounting
