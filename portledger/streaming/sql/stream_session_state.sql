WITH sessions AS (
    SELECT acct_session_id, min(timestamp) AS first_seen, max(timestamp) AS last_seen, count(*) AS events,
           bool_or(syslog_message_code = 3001) AS stopped, bool_or(syslog_message_code = 3002) AS updated,
           max(max(timestamp)) OVER () AS clock
    FROM radius_accounting
    WHERE acct_session_id IS NOT NULL AND syslog_message_code IN (3000, 3001, 3002)
    GROUP BY 1
)
SELECT acct_session_id,
       CASE WHEN stopped THEN 'stopped'
            WHEN last_seen < clock - INTERVAL 5 DAY THEN 'expired'
            WHEN last_seen < clock - INTERVAL 1 DAY THEN 'ghosted'
            WHEN updated THEN 'interim' ELSE 'started' END AS state,
       first_seen, last_seen, events
FROM sessions
