WITH starts AS (
    SELECT acct_session_id, timestamp AS started,
           upper(regexp_replace(calling_station_id, '^\s+|\s+$|[[:punct:]]', '', 'g')) AS mac
    FROM radius_accounting
    WHERE acct_session_id IS NOT NULL AND syslog_message_code = 3000
    QUALIFY row_number() OVER (PARTITION BY acct_session_id ORDER BY timestamp, id) = 1
), passes AS (
    SELECT *, upper(regexp_replace(calling_station_id, '^\s+|\s+$|[[:punct:]]', '', 'g')) AS mac
    FROM radius_authentications
    WHERE passed = 'Pass'
)
SELECT s.acct_session_id, s.started, s.mac, p.id AS auth_id, p.timestamp AS auth_time, p.username,
       p.policy_set_name, p.authorization_profiles, p.security_group
FROM starts s
LEFT JOIN passes p ON p.mac = s.mac AND p.timestamp BETWEEN s.started - INTERVAL 1 DAY AND s.started
QUALIFY row_number() OVER (PARTITION BY s.acct_session_id ORDER BY p.timestamp DESC, p.id DESC) = 1
