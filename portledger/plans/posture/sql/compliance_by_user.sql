SELECT username, count(*) AS assessments, count(*) FILTER (posture_status = 'Compliant') AS compliant,
       count(*) FILTER (posture_status = 'NonCompliant') AS noncompliant
FROM posture_assessments
GROUP BY 1
