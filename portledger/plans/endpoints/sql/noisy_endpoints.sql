SELECT calling_station_id AS mac, count(*) AS messages, CAST(sum(count(*)) OVER () AS BIGINT) AS all_messages
FROM (SELECT calling_station_id FROM radius_accounting UNION ALL SELECT calling_station_id FROM radius_authentications)
WHERE calling_station_id IS NOT NULL
GROUP BY 1
QUALIFY messages * 1000 >= all_messages
