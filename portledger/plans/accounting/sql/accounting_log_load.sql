SELECT CAST(timestamp AS DATE) AS "day", count(DISTINCT id) AS records,
       count(DISTINCT nullif(acct_session_id, '')) AS sessions,
       min(timestamp) AS first_time, max(timestamp) AS last_time
FROM radius_accounting
GROUP BY 1
