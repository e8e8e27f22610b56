SELECT mac_address, if(regexp_matches(mac_address, '^.[26AaEe]'), mac_address[2], '✕') AS random,
       strftime(create_time, '%Y-%m-%d %H:%M:%S') AS created, endpoint_ip, endpoint_policy, matched_value,
       static_assignment AS is_static, static_group_assignment AS static_group, version
FROM endpoints_data
