WITH readable AS MATERIALIZED (
    SELECT * FROM api_responses WHERE status = 200 AND json_valid(body)
), listed AS (
    SELECT DISTINCT unnest(body ->> '$.SearchResult.resources[*].name') AS device_name, true AS is_listed
    FROM readable
    WHERE resource = 'networkdevice'
), attempts AS (
    SELECT device_name, count(DISTINCT id) AS n, max(timestamp) AS latest FROM radius_authentications GROUP BY 1
), messages AS (
    SELECT device_name, count(DISTINCT id) AS n, max(timestamp) AS latest FROM radius_accounting GROUP BY 1
)
SELECT device_name, coalesce(attempts.n, 0) AS authentications, coalesce(messages.n, 0) AS accounting,
       greatest(attempts.latest, messages.latest) AS last_seen,
       CASE WHEN is_listed IS NULL THEN 'unlisted' WHEN last_seen IS NULL THEN 'unused'
            WHEN accounting = 0 THEN 'no_accounting' ELSE 'ok' END AS finding
FROM listed FULL JOIN attempts USING (device_name) FULL JOIN messages USING (device_name)
WHERE device_name IS NOT NULL
