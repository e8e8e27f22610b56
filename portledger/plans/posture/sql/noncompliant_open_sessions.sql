WITH open_sessions AS (
    SELECT acct_session_id, max(upper(regexp_replace(calling_station_id, '^\s+|\s+$|[[:punct:]]', '', 'g'))) AS mac,
           max(device_name) AS device_name, max(timestamp) AS updated
    FROM radius_accounting
    WHERE acct_session_id IS NOT NULL AND syslog_message_code IN (3000, 3001, 3002)
    GROUP BY 1
    HAVING bool_or(syslog_message_code = 3000) AND NOT bool_or(syslog_message_code = 3001)
       AND updated > TIMESTAMP '2024-01-30 23:59:59' - INTERVAL 5 DAY
), latest AS (
    SELECT *, upper(regexp_replace(endpoint_mac_address, '^\s+|\s+$|[[:punct:]]', '', 'g')) AS mac
    FROM posture_assessments
    QUALIFY row_number() OVER (PARTITION BY mac ORDER BY timestamp DESC, id DESC) = 1
)
SELECT open_sessions.*, timestamp AS assessed_at, username, posture_agent_version
FROM open_sessions JOIN latest USING (mac)
WHERE posture_status = 'NonCompliant'
