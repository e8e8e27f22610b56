WITH facts AS (
    SELECT acct_session_id, count(*) AS logs, min(timestamp) AS first_time, max(timestamp) AS last_time,
           max(syslog_message_code) AS code_max, max(acct_session_time) AS seconds, max(calling_station_id) AS mac
    FROM radius_accounting
    WHERE syslog_message_code < 3003 AND timestamp > TIMESTAMP '2024-01-30 23:59:59' - INTERVAL 4 DAY
    GROUP BY ALL
    HAVING NOT bool_or(syslog_message_code = 3001)
)
SELECT acct_session_id, logs,
       CASE WHEN last_time < TIMESTAMP '2024-01-30 23:59:59' - INTERVAL 1 DAY THEN '∅'
            WHEN code_max = 3002 THEN '⧖' WHEN code_max = 3000 THEN '▷' END AS state,
       strftime(first_time, '%Y-%m-%d %H:%M:%S') AS started, strftime(last_time, '%Y-%m-%d %H:%M:%S') AS updated,
       code_max, coalesce(seconds, 0) AS session_time, mac
FROM facts
ANTI JOIN (SELECT acct_session_id FROM radius_accounting WHERE syslog_message_code = 3001) USING (acct_session_id)
WHERE state IS NOT NULL
