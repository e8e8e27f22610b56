SELECT row_number() OVER (ORDER BY timestamp DESC, id DESC) AS "position", id, timestamp, location, device_name,
       calling_station_id, username, passed, failure_reason
FROM radius_authentications
WHERE location LIKE '%All%'
QUALIFY "position" BETWEEN 101 AND 200
