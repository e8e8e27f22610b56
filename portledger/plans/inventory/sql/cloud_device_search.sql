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
    SELECT d.id AS serial, d.name, d.item ->> 'mac' AS mac, d.item ->> 'model' AS model,
           d.item ->> 'productType' AS product_type, n.name AS network
    FROM latest d JOIN latest n ON n.id = (d.item ->> 'networkId')
    WHERE d.resource = 'devices' AND n.resource = 'networks' AND (n.item ->> 'organizationId') = '550001'
)
SELECT 'lab_aps' AS "search", * FROM owned WHERE network GLOB '*lab*' AND name ILIKE '%ap%'
UNION ALL SELECT 'model', * FROM owned WHERE regexp_matches(model, '^SW[12]')
UNION ALL SELECT 'models', * FROM owned WHERE model IN ('AP46', 'GW68')
UNION ALL SELECT 'types', * FROM owned WHERE product_type IN ('camera', 'sensor')
UNION ALL SELECT 'serial', * FROM owned WHERE contains(serial, 'K7')
