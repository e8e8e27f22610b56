WITH widths AS (
    SELECT 'radius_accounting' AS view_name, max(length(CAST(COLUMNS(*) AS VARCHAR))) FROM radius_accounting
    UNION ALL BY NAME
    SELECT 'radius_authentications' AS view_name, max(length(CAST(COLUMNS(*) AS VARCHAR))) FROM radius_authentications
    UNION ALL BY NAME
    SELECT 'admin_audit_log' AS view_name, max(length(CAST(COLUMNS(*) AS VARCHAR))) FROM admin_audit_log
    UNION ALL BY NAME
    SELECT 'endpoints_data' AS view_name, max(length(CAST(COLUMNS(*) AS VARCHAR))) FROM endpoints_data
)
SELECT view_name, w.column_name, CAST(width AS INTEGER) AS width
FROM widths UNPIVOT INCLUDE NULLS (width FOR column_name IN (COLUMNS(* EXCLUDE view_name))) w
JOIN information_schema.columns c ON c.table_name = view_name AND c.column_name = w.column_name
WHERE c.data_type = 'VARCHAR'
