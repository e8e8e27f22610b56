SELECT strftime(timestamp, '%Y-%m-%d') AS "day",
       count(*) FILTER (acct_status_type = 'Start') AS starts,
       count(*) FILTER (acct_status_type = 'Stop') AS stops,
       if(starts = 0, 0, (200 * stops + starts) // (2 * starts)) / 100 AS stop_to_start,
       count(*) FILTER (acct_status_type = 'Interim-Update') AS interims,
       (200 * interims + count(*)) // (2 * count(*)) / 100 AS interim_to_total,
       count(*) FILTER (syslog_message_code > 3002) AS others, count(*) AS total
FROM radius_accounting
GROUP BY 1
