SELECT admin_name, count(admin_name) AS logins, max(timestamp) AS last_time, max(node_name) AS node_name,
       max(admin_session) AS admin_session, max(event_details) AS event
FROM admin_audit_log
WHERE source_view = 'administrator_logins'
GROUP BY 1
