WITH sessions AS (
    SELECT CASE WHEN length(raw) IN (12, 14, 17)
                 AND regexp_full_match(raw, '[[:punct:]]*([[:xdigit:]][[:punct:]]*){12}')
                THEN upper(regexp_replace(raw, '[[:punct:]]', '', 'g')) END AS mac,
           nas_ip_address, acct_session_id, min(timestamp) AS started, max(timestamp) AS ended
    FROM (SELECT *, calling_station_id AS raw FROM radius_accounting)
    WHERE syslog_message_code IN (3000, 3001, 3002) AND acct_session_id IS NOT NULL
    GROUP BY ALL
)
SELECT s.*, count(*) AS clashes, count(DISTINCT o.nas_ip_address) AS other_devices,
       min(greatest(s.started, o.started)) AS first_clash
FROM sessions s
JOIN sessions o ON s.mac = o.mac AND s.nas_ip_address <> o.nas_ip_address
WHERE greatest(s.started, o.started) < least(s.ended, o.ended)
GROUP BY ALL
