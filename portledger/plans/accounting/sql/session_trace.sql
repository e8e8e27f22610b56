WITH requested AS (
    SELECT acct_session_id FROM radius_accounting
    WHERE syslog_message_code = 3001 AND acct_session_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY CAST(timestamp AS DATE) ORDER BY timestamp DESC, id DESC) = 1
), messages AS (
    SELECT * FROM radius_accounting SEMI JOIN requested USING (acct_session_id)
), links AS (
    SELECT DISTINCT acct_session_id, audit_session_id FROM messages
), steps AS (
    SELECT acct_session_id, 'radius_accounting' AS view_name, id, timestamp, acct_status_type AS status,
           calling_station_id AS mac, username, node_name
    FROM messages
    UNION
    SELECT acct_session_id, 'radius_authentications', id, timestamp, passed, calling_station_id, username, node_name
    FROM radius_authentications JOIN links USING (audit_session_id)
    UNION
    SELECT acct_session_id, 'posture_assessments', id, timestamp, posture_status, endpoint_mac_address, username,
           node_name
    FROM posture_assessments JOIN links ON session_id = audit_session_id
)
SELECT acct_session_id, view_name, id,
       CAST(row_number() OVER (PARTITION BY acct_session_id ORDER BY timestamp, view_name, id) AS INTEGER) AS position,
       timestamp, status, mac, username, node_name
FROM steps
