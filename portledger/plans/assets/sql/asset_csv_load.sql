WITH split_lines AS (
    SELECT line_id,
           list_transform(
               regexp_extract_all(line || ',', '\s*("(?:[^"]|"")*"|[^,]*?)\s*,', 1),
               lambda raw: nullif(if(raw LIKE '"%"', trim(replace(raw[2:-2], '""', '"')), raw), '')
           ) AS f
    FROM asset_csv_lines
    WHERE NOT starts_with(line, '#')
), assets AS (
    SELECT * FROM split_lines WHERE len(f) = 24 AND f[1] IS DISTINCT FROM 'Inventory-Id'
)
SELECT f[1] AS inventory_id, f[2] AS name, f[3] AS description, f[4] AS operational_status,
       try_strptime(f[6], '%Y-%m-%dT%H:%M:%S') AS updated, f[7] AS hardware_type, f[8] AS os, f[9] AS os_version,
       f[13] AS department, f[17] AS mac, f[21] AS site, line_id, count(*) OVER (PARTITION BY f[1]) AS lines
FROM assets
WHERE f[1] IS NOT NULL AND length(f[6]) = 19 AND updated IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY f[1] ORDER BY updated DESC, line_id DESC) = 1
