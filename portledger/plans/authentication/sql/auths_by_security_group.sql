WITH counted AS (
    SELECT security_group, count(*) FILTER (passed = 'Pass') AS passes, count(*) FILTER (passed = 'Fail') AS failures,
           sum(response_time) AS time_sum, max(response_time) AS max_response_time
    FROM radius_authentications
    WHERE timestamp > TIMESTAMP '2024-01-30 23:59:59' - INTERVAL 30 DAY
    GROUP BY 1
)
SELECT security_group, passes AS passed, failures AS failed, passes + failures AS total,
       (20000 * failures + total) // nullif(2 * total, 0) / 100 AS failed_pct,
       (200 * time_sum + total) // nullif(2 * total, 0) / 100 AS total_response_time, max_response_time
FROM counted
