SELECT CAST(timestamp AS DATE) AS "day", username FROM posture_assessments WHERE posture_status = 'NonCompliant'
