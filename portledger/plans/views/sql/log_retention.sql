WITH records (view_name, id, timestamp) AS (
    SELECT 'radius_accounting', id, timestamp FROM radius_accounting
    UNION SELECT 'radius_authentications', id, timestamp FROM radius_authentications
)
SELECT view_name, if(timestamp > TIMESTAMP '2024-01-30 23:59:59' - INTERVAL 7 DAY, 'live', 'archive') AS tier,
       CAST(timestamp AS DATE) AS day, count(*) AS records, min(timestamp) AS first_time, max(timestamp) AS last_time
FROM records
GROUP BY ALL
