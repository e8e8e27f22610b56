WITH leases AS (
    SELECT min(timestamp) FILTER (syslog_message_code = 3000) AS taken,
           coalesce(min(timestamp) FILTER (syslog_message_code = 3001), max(timestamp) + INTERVAL 5 DAY) AS freed
    FROM radius_accounting
    WHERE acct_session_id IS NOT NULL AND syslog_message_code IN (3000, 3001, 3002)
    GROUP BY acct_session_id
    HAVING freed > taken
), changes AS (
    SELECT taken AS moment, 1 AS step FROM leases
    UNION ALL SELECT freed, -1 FROM leases
    UNION ALL
    SELECT unnest(generate_series(CAST(CAST(min(taken) AS DATE) AS TIMESTAMP), TIMESTAMP '2024-01-30', INTERVAL 1 DAY)), 0
    FROM leases
), levels AS (
    SELECT moment, CAST(sum(sum(step)) OVER (ORDER BY moment) AS BIGINT) AS held FROM changes GROUP BY moment
)
SELECT CAST(moment AS DATE) AS "day", held AS peak, moment AS peak_at
FROM levels
WHERE moment < TIMESTAMP '2024-01-31'
QUALIFY row_number() OVER (PARTITION BY CAST(moment AS DATE) ORDER BY held DESC, moment) = 1
