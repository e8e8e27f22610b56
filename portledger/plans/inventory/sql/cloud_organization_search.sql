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
)
SELECT id, name, item ->> 'url' AS url FROM latest WHERE resource = 'organizations' AND name IS NOT NULL
