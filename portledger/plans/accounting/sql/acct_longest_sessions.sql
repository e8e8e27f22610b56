WITH lengths AS (
    SELECT acct_session_id, coalesce(max(acct_session_time), 0) AS seconds, min(timestamp) AS first_time,
           max(calling_station_id) AS mac
    FROM radius_accounting
    WHERE syslog_message_code NOT IN (3003, 3004)
    GROUP BY ALL
)
SELECT acct_session_id, rank() OVER (ORDER BY seconds DESC) AS place, seconds AS "time",
       format('{}d {}h {}m {}s', seconds // 86400, seconds % 86400 // 3600, seconds % 3600 // 60, seconds % 60)
           AS duration,
       strftime(first_time, '%Y-%m-%d %H:%M:%S') AS started, mac
FROM lengths
QUALIFY place <= (count(*) OVER () * 5 + 99) // 100
