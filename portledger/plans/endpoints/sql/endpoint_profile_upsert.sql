WITH verdicts AS (
    SELECT endpoint_id, endpoint_profile, timestamp
    FROM profiled_endpoints_summary
    WHERE endpoint_id IS NOT NULL AND endpoint_profile IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY endpoint_id ORDER BY timestamp DESC, id DESC) = 1
), merged AS (
    SELECT *,
           CASE WHEN mac_address IS NULL THEN 'inserted'
                WHEN timestamp > coalesce(update_time, create_time) AND static_assignment IS DISTINCT FROM 'true'
                    THEN 'updated'
                ELSE 'kept' END AS change
    FROM endpoints_data FULL JOIN verdicts ON endpoint_id = mac_address
)
SELECT coalesce(mac_address, endpoint_id) AS mac_address,
       if(change = 'kept', endpoint_policy, endpoint_profile) AS endpoint_policy,
       if(change = 'kept', update_time, timestamp) AS update_time, change
FROM merged
