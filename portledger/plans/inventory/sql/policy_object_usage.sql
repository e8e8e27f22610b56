WITH readable AS MATERIALIZED (
    SELECT * FROM api_responses
    WHERE status = 200 AND json_valid(body)
      AND resource IN ('policyset', 'sgt', 'endpointgroup', 'authorizationprofile')
), lists AS (
    SELECT *, json_extract(body, '$.SearchResult.resources[*]') || json_extract(body, '$.response[*]') AS entries
    FROM readable
), listed AS (
    SELECT resource, entry ->> 'name' AS name, true AS is_listed,
           first(if(resource = 'policyset', entry ->> 'state', NULL) ORDER BY response_id DESC, place DESC) AS state
    FROM (SELECT resource, response_id, unnest(entries) AS entry, generate_subscripts(entries, 1) AS place FROM lists)
    GROUP BY 1, 2
), uses (resource, name, id, timestamp) AS (
    SELECT 'policyset', policy_set_name, id, timestamp FROM radius_authentications
    UNION SELECT 'sgt', security_group, id, timestamp FROM radius_authentications
    UNION SELECT 'endpointgroup', identity_group, id, timestamp FROM radius_authentications
    UNION SELECT 'authorizationprofile', unnest(string_split(authorization_profiles, ',')), id, timestamp
          FROM radius_authentications
), used AS (
    SELECT resource, name, count(*) AS hits, max(timestamp) AS last_hit FROM uses GROUP BY ALL
)
SELECT resource, name, state AS policyset_status, coalesce(hits, 0) AS hits, last_hit,
       CASE WHEN is_listed IS NULL THEN 'unlisted' WHEN used.hits IS NULL THEN 'unused' ELSE 'used' END AS finding
FROM listed FULL JOIN used USING (resource, name)
WHERE name <> ''
