WITH records AS (
    SELECT id, timestamp, acct_session_id, syslog_message_code, nas_ip_address, event_timestamp, acct_session_time,
           count(*) AS copies
    FROM radius_accounting
    GROUP BY ALL
), seen AS (
    SELECT *, max(timestamp) OVER (ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS clock,
           CASE WHEN acct_session_id IS NOT NULL AND syslog_message_code IN (3000, 3001, 3002)
                THEN nullif(min(id) OVER message, id) END AS first_id
    FROM records
    WINDOW message AS (
        PARTITION BY acct_session_id, syslog_message_code, nas_ip_address, event_timestamp, acct_session_time
    )
)
SELECT id, timestamp, acct_session_id,
       CASE WHEN first_id IS NOT NULL THEN 'resent' WHEN timestamp < clock - INTERVAL 1 HOUR THEN 'late' ELSE 'fed' END
           AS outcome,
       first_id, copies
FROM seen
