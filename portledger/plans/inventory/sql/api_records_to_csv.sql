WITH readable AS MATERIALIZED (
    SELECT * FROM api_responses WHERE status = 200 AND json_valid(body)
), unpacked AS (
    SELECT response_id, resource,
           CASE WHEN json_type(body) = 'ARRAY' THEN json_extract(body, '$[*]')
                WHEN json_type(body, '$.SearchResult.resources') = 'ARRAY'
                    THEN json_extract(body, '$.SearchResult.resources[*]')
                WHEN json_type(body, '$.response') = 'ARRAY' THEN json_extract(body, '$.response[*]')
                WHEN json_type(body, '$.*') = ['OBJECT'] THEN json_extract(body, '$.*')
                ELSE [json(body)] END AS elements
    FROM readable
), objects AS (
    SELECT *, count(*) OVER (PARTITION BY resource) AS records
    FROM (SELECT response_id, resource, unnest(elements) AS item, generate_subscripts(elements, 1) AS place FROM unpacked)
    WHERE json_type(item) = 'OBJECT'
), cells AS (
    SELECT *, unnest(json_keys(item)) AS field, unnest(json_type(item, '$.*')) AS kind,
           generate_subscripts(json_keys(item), 1) AS key_place
    FROM objects
)
SELECT resource, field,
       CAST(row_number() OVER (PARTITION BY resource ORDER BY min([response_id, place, key_place])) AS INTEGER)
           AS "position",
       records, count(*) FILTER (kind <> 'NULL') AS filled
FROM cells
WHERE field <> 'link'
GROUP BY resource, field, records
