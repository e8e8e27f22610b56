SELECT id, timestamp, nullif(admin_name, '') AS admin_name, nullif(event, '') AS event,
       nullif(failure_flag, '') AS failure_flag, nullif(requested_operation, '') AS requested_operation,
       nullif(object_type, '') AS object_type, nullif(object_name, '') AS object_name,
       nullif(modified_properties, '') AS modified_properties
FROM admin_audit_log
WHERE source_view = 'change_configuration_audit' AND timestamp BETWEEN '2024-01-01 00:00:00' AND '2024-01-30 00:00:00'
