WITH recent AS (
    SELECT unnest([4, 30]) AS lookback_days, * FROM radius_accounting WHERE syslog_message_code < 3003
), facts AS (
    SELECT lookback_days, acct_session_id, count(*) AS logs, min(timestamp) AS first_time,
           max(timestamp) AS last_time, max(syslog_message_code) AS code_max,
           max(acct_session_time) AS session_time, max(calling_station_id) AS mac
    FROM recent
    WHERE timestamp > TIMESTAMP '2024-01-30 23:59:59' - to_days(lookback_days)
    GROUP BY ALL
)
SELECT lookback_days, acct_session_id, logs,
       CASE WHEN code_max = 3001 THEN '□'
            WHEN last_time < TIMESTAMP '2024-01-30 23:59:59' - INTERVAL 5 DAY THEN '⛝'
            WHEN last_time < TIMESTAMP '2024-01-30 23:59:59' - INTERVAL 1 DAY THEN '∅'
            WHEN code_max = 3002 THEN '⧖' WHEN code_max = 3000 THEN '▷' ELSE '?' END AS state,
       state IN ('∅', '⧖', '▷') AS active,
       strftime(first_time, '%Y-%m-%d %H:%M:%S') AS started, strftime(last_time, '%Y-%m-%d %H:%M:%S') AS updated,
       code_max, session_time, mac
FROM facts
