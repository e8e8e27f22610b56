SELECT id, timestamp, username, endpoint_mac_address, nad_location, c.policy, c.enforcement_name, c.condition_name,
       c.condition_status
FROM (SELECT *, unnest(conditions) AS c FROM posture_assessments WHERE posture_status = 'NonCompliant')
WHERE c.enforcement_type = 'Mandatory' AND c.policy_status = 'Failed'
