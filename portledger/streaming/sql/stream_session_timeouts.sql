WITH instants AS (
    SELECT acct_session_id, timestamp, bool_or(syslog_message_code = 3001) AS stops
    FROM radius_accounting
    WHERE acct_session_id IS NOT NULL AND syslog_message_code IN (3000, 3001, 3002)
    GROUP BY ALL
), silences AS (
    SELECT acct_session_id, timestamp AS silent_since, lead(timestamp) OVER session AS heard_again,
           bool_or(stops) OVER session AS stopped, max(timestamp) OVER () AS clock
    FROM instants
    WINDOW session AS (PARTITION BY acct_session_id ORDER BY timestamp)
)
SELECT acct_session_id, silent_since, silent_since + INTERVAL 1 DAY AS ghosted_at,
       CASE WHEN coalesce(heard_again, clock) > silent_since + INTERVAL 5 DAY THEN silent_since + INTERVAL 5 DAY END
           AS expired_at,
       heard_again
FROM silences
WHERE NOT stopped AND coalesce(heard_again, clock) > silent_since + INTERVAL 1 DAY
