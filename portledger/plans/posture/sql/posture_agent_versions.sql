SELECT DISTINCT posture_agent_version, endpoint_mac_address
FROM posture_assessments
WHERE posture_agent_version IS NOT NULL AND endpoint_mac_address IS NOT NULL
