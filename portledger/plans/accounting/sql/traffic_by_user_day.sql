WITH steps AS (
    SELECT username, timestamp, acct_session_id,
           acct_input_octets - lag(acct_input_octets, 1, 0) OVER readings AS step_in,
           acct_output_octets - lag(acct_output_octets, 1, 0) OVER readings AS step_out
    FROM radius_accounting
    WHERE acct_session_id IS NOT NULL AND acct_session_time IS NOT NULL
      AND acct_input_octets IS NOT NULL AND acct_output_octets IS NOT NULL
    WINDOW readings AS (PARTITION BY acct_session_id ORDER BY acct_session_time, timestamp, id)
)
SELECT username, CAST(timestamp AS DATE) AS "day",
       CAST(sum(step_in + if(step_in < 0, 4294967296, 0)) AS BIGINT) AS octets_in,
       CAST(sum(step_out + if(step_out < 0, 4294967296, 0)) AS BIGINT) AS octets_out,
       count(DISTINCT acct_session_id) AS sessions
FROM steps
GROUP BY 1, 2
