SELECT syslog_message_code AS code, count(*) AS total, max(acct_status_type) AS status_type
FROM radius_accounting
GROUP BY 1
