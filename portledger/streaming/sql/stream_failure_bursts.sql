WITH failed AS (
    SELECT DISTINCT calling_station_id AS mac, id, timestamp, username
    FROM radius_authentications
    WHERE passed = 'Fail' AND calling_station_id IS NOT NULL
), paused AS (
    SELECT *, timestamp > lag(timestamp) OVER (PARTITION BY mac ORDER BY timestamp, id) + INTERVAL 5 MINUTE AS opens
    FROM failed
), runs AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY mac ORDER BY timestamp, id) AS run FROM paused
)
SELECT mac, min(timestamp) AS first_failed, max(timestamp) AS last_failed, count(*) AS failures,
       count(DISTINCT username) AS usernames
FROM runs
GROUP BY mac, run
HAVING failures >= 5
