SELECT response_id, host, resource, path, status, if(status = 200, 'unreadable body', 'failed call') AS problem
FROM api_responses
WHERE (status = 200 AND json_valid(body)) IS NOT TRUE
