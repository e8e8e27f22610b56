SELECT timestamp, admin_name AS administrator, ip_address AS client_ip, node_name AS "server",
       http_method AS "method", http_code AS status, http_status, request_name, response_duration AS "time",
       error_message AS "error"
FROM admin_audit_log
WHERE source_view = 'openapi_operations'
