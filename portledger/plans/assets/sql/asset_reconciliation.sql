WITH split_lines AS (
    SELECT line_id,
           list_transform(
               regexp_extract_all(line || ',', '\s*("(?:[^"]|"")*"|[^,]*?)\s*,', 1),
               lambda raw: nullif(if(raw LIKE '"%"', trim(replace(raw[2:-2], '""', '"')), raw), '')
           ) AS f
    FROM asset_csv_lines
    WHERE NOT starts_with(line, '#')
), current_assets AS (
    SELECT f[17] AS raw, f[1] AS inventory_id, f[4] AS status,
           try_strptime(f[6], '%Y-%m-%dT%H:%M:%S') AS updated, line_id
    FROM split_lines
    WHERE len(f) = 24 AND f[1] IS NOT NULL AND length(f[6]) = 19 AND updated IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY f[1] ORDER BY updated DESC, line_id DESC) = 1
), sightings AS (
    FROM current_assets
    UNION ALL BY NAME SELECT mac_address AS raw, true AS endpoint FROM endpoints_data
    UNION ALL BY NAME SELECT calling_station_id AS raw, timestamp FROM radius_authentications WHERE passed = 'Pass'
), addresses AS (
    SELECT CASE WHEN length(raw) IN (12, 14, 17)
                 AND regexp_full_match(raw, '[[:punct:]]*([[:xdigit:]][[:punct:]]*){12}')
                THEN upper(regexp_replace(raw, '[[:punct:]]', '', 'g')) END AS mac,
           count(line_id) AS assets,
           first(inventory_id ORDER BY updated DESC NULLS LAST, line_id DESC) AS inventory_id,
           first(status ORDER BY updated DESC NULLS LAST, line_id DESC) AS operational_status,
           count(endpoint) > 0 AS known, max(timestamp) AS last_pass
    FROM sightings
    GROUP BY 1
)
SELECT *, CASE WHEN assets = 0 THEN 'no_asset' WHEN assets > 1 THEN 'shared_mac'
               WHEN operational_status = 'Retired' AND last_pass IS NOT NULL THEN 'retired_in_use'
               WHEN NOT known AND last_pass IS NULL THEN 'never_seen' ELSE 'ok' END AS finding
FROM addresses
WHERE mac IS NOT NULL
