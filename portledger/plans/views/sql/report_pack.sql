WITH readable AS MATERIALIZED (
    SELECT * FROM api_responses WHERE status = 200 AND json_valid(body)
), entries AS (
    SELECT resource, unnest((body ->> '$.SearchResult.resources[*].id') || (body ->> '$.response[*].id')) AS id
    FROM readable
), inventories AS (
    SELECT unnest(['networkdevicegroup', 'networkdevice', 'endpointgroup', 'node', 'policyset',
                   'authorizationprofile', 'sgt', 'sgacl']) AS resource
), changes AS (
    SELECT * FROM admin_audit_log WHERE source_view = 'change_configuration_audit'
)
SELECT 'object_types' AS report, count(DISTINCT object_type) AS row_count FROM changes
UNION ALL
SELECT 'config_audit', count(*) FROM changes WHERE timestamp > TIMESTAMP '2024-01-30 23:59:59' - INTERVAL 1 DAY
UNION ALL
SELECT 'authentications', count(*)
FROM radius_authentications WHERE timestamp > TIMESTAMP '2024-01-30 23:59:59' - INTERVAL 1 HOUR
UNION ALL
SELECT 'accounting', count(*) FROM radius_accounting WHERE timestamp > TIMESTAMP '2024-01-30 23:59:59' - INTERVAL 1 HOUR
UNION ALL
SELECT 'endpoints', count(*) FROM endpoints_data
UNION ALL
SELECT resource, count(DISTINCT id) FROM inventories LEFT JOIN entries USING (resource) GROUP BY 1
