SELECT strftime(a.timestamp, '%Y-%m-%d %H:%M:%S') AS "timestamp", a.acct_session_id AS session_id,
       a.acct_status_type AS status, a.syslog_message_code AS code, a.acct_session_time AS duration,
       a.acct_input_octets AS oct_in, a.acct_output_octets AS oct_out, a.acct_input_packets AS pack_in,
       a.acct_output_packets AS pack_out, a.acct_terminate_cause AS termination, a.calling_station_id AS mac,
       a.username, a.device_name
FROM radius_accounting a
WHERE a.timestamp > TIMESTAMP '2024-01-30 23:59:59' - INTERVAL 1 HOUR
