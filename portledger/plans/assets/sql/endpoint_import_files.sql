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
), readable AS MATERIALIZED (
    SELECT * FROM api_responses WHERE status = 200 AND json_valid(body)
), listed AS (
    SELECT resource, item ->> 'id' AS id, item ->> 'name' AS name
    FROM (SELECT resource, unnest(json_extract(body, '$.SearchResult.resources[*]')) AS item FROM readable)
), fresh AS (
    SELECT upper(regexp_replace(f[17], '[[:punct:]]', '', 'g')) AS address,
           coalesce(f[7], 'Unknown') AS identity_group, coalesce(f[3], '') AS description
    FROM assets
    WHERE regexp_full_match(address, '[0-9A-F]{12}') AND address NOT IN (
        SELECT upper(regexp_replace(mac_address, '^\s+|\s+$|[[:punct:]]', '', 'g')) FROM endpoints_data
    )
    QUALIFY row_number() OVER (PARTITION BY address ORDER BY line_id) = 1
)
SELECT array_to_string(regexp_extract_all(address, '..'), ':') AS mac_address, '' AS endpoint_policy, identity_group,
       description, mac_address AS user_name, 'false' AS static_assignment,
       if(identity_group = 'Unknown', 'false', 'true') AS static_group_assignment,
       (SELECT min(id) FROM listed WHERE resource = 'endpointgroup' AND name = identity_group) AS group_id
FROM fresh
