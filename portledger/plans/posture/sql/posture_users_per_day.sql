SELECT 'any' AS "scope", strftime(timestamp, '%Y-%m-%d') AS "day", count(DISTINCT username) AS users
FROM posture_assessments
GROUP BY 2
UNION ALL
SELECT posture_status, strftime(timestamp, '%Y-%m-%d'), count(DISTINCT username)
FROM posture_assessments
WHERE posture_status IN ('Compliant', 'NonCompliant')
GROUP BY 1, 2
