WITH levels AS (
    SELECT *, string_split(location, '#') AS segments, generate_subscripts(string_split(location, '#'), 1) AS level
    FROM radius_authentications
    WHERE location IS NOT NULL
)
SELECT array_to_string(segments[1:level], '#') AS path, CAST(level AS INTEGER) AS depth,
       count(*) FILTER (a.passed = 'Pass') AS passed, count(*) FILTER (a.passed = 'Fail') AS failed,
       count(*) AS total, count(DISTINCT calling_station_id) AS endpoints
FROM levels a
GROUP BY 1, 2
