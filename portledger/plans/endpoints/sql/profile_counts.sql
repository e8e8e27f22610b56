SELECT endpoint_profile, count(*) FILTER (endpoint_profile IS NOT NULL) AS total
FROM profiled_endpoints_summary
GROUP BY 1
