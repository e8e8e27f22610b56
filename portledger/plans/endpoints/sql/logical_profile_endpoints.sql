SELECT logical_profile, assigned_policies, mac_address
FROM endpoints_data JOIN logical_profiles ON endpoint_policy = assigned_policies
