SELECT calling_station_id AS mac, username, failure_reason, count(*) AS total
FROM radius_authentications
WHERE failure_reason IS NOT NULL
GROUP BY ALL
