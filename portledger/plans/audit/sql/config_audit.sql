SELECT id, timestamp, node_name, admin_name, ip_address, interface, event, object_type, object_name,
       requested_operation, modified_properties, failure_flag
FROM admin_audit_log
WHERE source_view = 'change_configuration_audit' AND timestamp > TIMESTAMP '2024-01-30 23:59:59' - INTERVAL 1 DAY
