WITH calls AS (
    SELECT host, resource, status,
           TRY_CAST(if(status = 200 AND json_valid(body), body, NULL) ->> '$.SearchResult.total' AS BIGINT) AS given
    FROM api_responses
    WHERE starts_with(path, '/config/')
)
SELECT host, resource, coalesce(max(given), 0) AS total,
       CASE WHEN max(given) IS NULL THEN if(bool_or(status = 404), 'Not configured', 'Exception') END AS note
FROM calls
GROUP BY 1, 2
