SELECT TRY_CAST(regexp_extract(failure_reason, '^([0-9]{1,9})([^0-9]|$)', 1) AS INTEGER) AS "error",
       count(*) AS total, max(nullif(regexp_replace(failure_reason, '^[0-9]+ *', ''), '')) AS message_text
FROM radius_authentications
WHERE passed = 'Fail'
GROUP BY 1
