WITH readings AS (
    SELECT node_name, timestamp, 1 AS request, response_time FROM radius_authentications
    UNION ALL BY NAME SELECT node_name, timestamp, 1 AS request, response_time FROM radius_accounting
    UNION ALL BY NAME SELECT node_name, timestamp, cpu_utilization FROM system_summary
)
SELECT node_name, date_trunc('hour', timestamp) AS logged_time, count(request) AS radius_requests_hr,
       count(request) / 3600 AS avg_tps, avg(response_time) AS avg_latency_per_req,
       avg(cpu_utilization) AS avg_load, CAST(max(cpu_utilization) AS DOUBLE) AS max_load
FROM readings
WHERE node_name IS NOT NULL AND timestamp > TIMESTAMP '2024-01-30 23:59:59' - INTERVAL 1 DAY
GROUP BY 1, 2
