WITH sessions AS (
    SELECT nas_ip_address, acct_session_id, max(calling_station_id) AS mac,
           min(timestamp) AS first_seen, max(timestamp) AS last_seen
    FROM radius_accounting
    WHERE syslog_message_code IN (3000, 3001, 3002) AND acct_session_id IS NOT NULL
    GROUP BY ALL
    HAVING NOT bool_or(syslog_message_code = 3001)
)
SELECT s.*, r.id AS restart_id, r.timestamp AS restart_at, r.syslog_message_code AS restart_code
FROM sessions s
JOIN radius_accounting r ON r.nas_ip_address = s.nas_ip_address AND r.syslog_message_code IN (3003, 3004)
WHERE r.timestamp > s.last_seen AND r.timestamp <= s.last_seen + INTERVAL 5 DAY
QUALIFY row_number() OVER (PARTITION BY s.nas_ip_address, s.acct_session_id ORDER BY r.timestamp, r.id) = 1
