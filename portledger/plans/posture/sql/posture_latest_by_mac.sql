SELECT posture_agent_version, endpoint_mac_address, endpoint_operating_system, posture_status
FROM posture_assessments
WHERE endpoint_mac_address IS NOT NULL
QUALIFY rank() OVER (PARTITION BY endpoint_mac_address ORDER BY timestamp DESC) = 1
