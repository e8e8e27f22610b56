SELECT strftime(timestamp, '%Y-%m-%d') AS "day",
       count(*) FILTER (a.passed = 'Pass') AS passed, count(*) FILTER (a.passed = 'Fail') AS failed,
       count(*) AS total,
       (200 * count(*) FILTER (a.passed = 'Fail') + count(*) FILTER (a.passed IN ('Pass', 'Fail')))
           // nullif(2 * count(*) FILTER (a.passed IN ('Pass', 'Fail')), 0) || '%' AS fail_pct,
       CAST(round(median(response_time)) AS BIGINT) AS median_resp_ms, max(response_time) AS max_resp_ms
FROM radius_authentications a
GROUP BY 1
