SELECT strftime(a.timestamp, '%Y-%m-%d %H:%M:%S') AS "timestamp", ip_address, admin_name, admin_session,
       if(length(a.event_details) > 40, left(a.event_details, 39) || '...', a.event_details) AS event_details, event
FROM admin_audit_log a
WHERE source_view = 'administrator_logins' AND admin_name = 'readonly'
ORDER BY a.timestamp, id
LIMIT 100
