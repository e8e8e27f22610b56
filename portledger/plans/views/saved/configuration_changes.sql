-- Configuration changes from :since to :until, both included.
SELECT id, timestamp, admin_name, event, failure_flag, requested_operation, object_type, object_name,
       modified_properties
FROM admin_audit_log
WHERE source_view = 'change_configuration_audit' AND timestamp BETWEEN :since AND :until
ORDER BY timestamp, id
