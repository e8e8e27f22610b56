WITH RECURSIVE answers AS (
    SELECT url, redir, coalesce(status, 666) AS status
    FROM web_fetches
    QUALIFY fetch_id = max(fetch_id) OVER (PARTITION BY url)
), walks(url, reached, visited) AS (
    SELECT url, redir, [url] FROM answers WHERE redir IS NOT NULL
    UNION ALL
    SELECT walks.url, answers.redir, list_append(visited, reached)
    FROM walks JOIN answers ON answers.url = reached
    WHERE answers.redir IS NOT NULL AND NOT list_contains(visited, reached)
), ends AS (
    SELECT url, reached, CAST(len(visited) AS INTEGER) AS steps, list_contains(visited, reached) AS loops
    FROM walks
    QUALIFY steps = max(steps) OVER (PARTITION BY url)
)
SELECT ends.url, CASE WHEN loops THEN 'loop' WHEN answers.url IS NULL THEN 'unfetched' ELSE 'resolved' END AS outcome,
       if(loops, NULL, reached) AS final_url, if(loops, NULL, steps) AS hops,
       if(loops, NULL, answers.status) AS status
FROM ends LEFT JOIN answers ON answers.url = reached
