WITH readable AS MATERIALIZED (
    SELECT * FROM api_responses WHERE status = 200 AND json_valid(body)
), elements AS (
    SELECT resource, response_id, unnest(json_extract(body, '$[*]')) AS item,
           generate_subscripts(json_extract(body, '$[*]'), 1) AS place
    FROM readable
), latest AS (
    SELECT resource, item, item ->> if(resource = 'devices', 'serial', 'id') AS id, item ->> 'name' AS name
    FROM elements
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY resource, id ORDER BY response_id DESC, place DESC) = 1
), owned AS (
    SELECT n.id, n.name, n.item ->> 'url' AS url, CAST(json_extract(n.item, 'tags') AS VARCHAR[]) AS tags,
           o.name AS organization
    FROM latest n JOIN latest o ON o.id = (n.item ->> 'organizationId')
    WHERE n.resource = 'networks' AND o.resource = 'organizations' AND o.name GLOB '*Quill*'
)
SELECT 'lab*' AS pattern, * FROM owned WHERE name GLOB '*lab*'
UNION ALL SELECT '^(Lab|branch)-', * FROM owned WHERE regexp_matches(name, '^(Lab|branch)-')
UNION ALL SELECT '-[b-m]???', * FROM owned WHERE regexp_matches(name, '-[b-m]...$')
