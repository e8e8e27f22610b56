SELECT admin_name, source_view, id, strftime(a.timestamp, '%Y-%m-%d %H:%M:%S') AS "timestamp", ip_address,
       if(source_view = 'openapi_operations', http_method, event) AS "action",
       if(source_view = 'openapi_operations', request_name, object_name) AS "target",
       object_type, failure_flag, modified_properties, http_code
FROM admin_audit_log a
WHERE source_view IN ('change_configuration_audit', 'openapi_operations')
  AND a.timestamp > TIMESTAMP '2024-01-30 23:59:59' - INTERVAL 7 DAY
  AND admin_name IN (SELECT admin_name FROM admin_audit_log WHERE source_view = 'administrator_logins')
