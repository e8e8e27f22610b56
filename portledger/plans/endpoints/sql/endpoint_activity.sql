SELECT mac_address, if(regexp_matches(mac_address, '^.[26AaEe]'), mac_address[2], ' ') AS random,
       date_trunc('second', create_time) AS created, date_trunc('second', update_time) AS updated,
       round(date_diff('second', updated, TIMESTAMP '2024-01-30 23:59:59') / 864) / 100 AS inactive_days,
       round(date_diff('second', created, TIMESTAMP '2024-01-30 23:59:59') / 864) / 100 AS age_days,
       endpoint_ip, endpoint_policy, matched_value AS cf, static_assignment AS is_static,
       static_group_assignment AS static_group, version
FROM endpoints_data
