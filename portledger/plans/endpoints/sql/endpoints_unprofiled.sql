SELECT mac_address, CASE WHEN regexp_matches(mac_address, '^.[26AaEe]') THEN '✔' END AS random, endpoint_policy,
       matched_value AS cf, create_time, update_time, version AS ver
FROM endpoints_data
WHERE endpoint_policy = 'Unknown'
