SELECT strftime(timestamp, '%Y-%m-%d %H:00:00') AS "hour", count(*) AS starts
FROM radius_accounting
WHERE acct_status_type = 'Start'
GROUP BY 1
