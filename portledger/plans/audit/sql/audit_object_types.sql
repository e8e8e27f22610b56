SELECT DISTINCT object_type
FROM admin_audit_log
WHERE source_view = 'change_configuration_audit' AND object_type IS NOT NULL
