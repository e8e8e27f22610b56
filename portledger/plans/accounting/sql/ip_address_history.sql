WITH sightings AS (
    SELECT DISTINCT id, timestamp, acct_session_id, framed_ip_address AS ip, calling_station_id
    FROM radius_accounting
    WHERE acct_session_id IS NOT NULL AND framed_ip_address IS NOT NULL
), marked AS (
    SELECT *, ip IS DISTINCT FROM lag(ip) OVER (PARTITION BY acct_session_id ORDER BY timestamp, id) AS opens
    FROM sightings
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY acct_session_id ORDER BY timestamp, id) AS place
    FROM marked
)
SELECT acct_session_id, CAST(place AS INTEGER) AS stretch, max(ip) AS ip, min(timestamp) AS first_seen,
       max(timestamp) AS last_seen,
       lead(min(timestamp)) OVER (PARTITION BY acct_session_id ORDER BY place) AS replaced_at,
       count(*) AS events, max(calling_station_id) AS mac
FROM numbered
GROUP BY acct_session_id, place
