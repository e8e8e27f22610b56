WITH candidates(preset, direction, row_limit, timestamp, id, node) AS (
    SELECT 'radius_accounting', 1, 10, timestamp, id, node_name FROM radius_accounting
    UNION ALL SELECT 'radius_authentications', 1, 10, timestamp, id, node_name FROM radius_authentications
    UNION ALL SELECT 'profiled_endpoints_summary', -1, 10, timestamp, id, host FROM profiled_endpoints_summary
    UNION ALL SELECT 'system_summary', 1, 50, timestamp, NULL, node_name FROM system_summary
    UNION ALL
    SELECT 'radius_accounting_week', -1, 10, timestamp, id, node_name
    FROM radius_accounting WHERE timestamp > TIMESTAMP '2024-01-30 23:59:59' - INTERVAL 7 DAY
    UNION ALL
    SELECT 'radius_authentications_week', 1, 10, timestamp, id, node_name
    FROM radius_authentications WHERE timestamp > TIMESTAMP '2024-01-30 23:59:59' - INTERVAL 7 DAY
    UNION ALL
    SELECT 'radius_errors_view', 1, 1, timestamp, id, node_name FROM radius_authentications WHERE passed = 'Fail'
    UNION ALL
    SELECT 'openapi_operations', 1, 10, timestamp, id, node_name
    FROM admin_audit_log WHERE source_view = 'openapi_operations'
)
SELECT preset,
       CAST(row_number() OVER (PARTITION BY preset ORDER BY direction * epoch_us(timestamp), id, node) AS INTEGER)
           AS "position",
       timestamp, id, node
FROM candidates
QUALIFY "position" <= row_limit
