SELECT mac_address, id, strftime(create_time, '%Y-%m-%d %H:%M:%S.%f') AS create_time,
       strftime(update_time, '%Y-%m-%d %H:%M:%S.%f') AS update_time, endpoint_ip, hostname, endpoint_policy,
       matched_value AS cf, static_assignment AS is_static, static_group_assignment AS static_group,
       custom_attributes, version
FROM endpoints_data
