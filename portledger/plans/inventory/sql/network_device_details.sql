WITH readable AS MATERIALIZED (
    SELECT * FROM api_responses WHERE status = 200 AND json_valid(body)
), listed AS (
    SELECT unnest(body ->> '$.SearchResult.resources[*].id') AS id FROM readable WHERE resource = 'networkdevice'
), details AS (
    SELECT body ->> '$.NetworkDevice.id' AS id, arg_max(json_extract(body, '$.NetworkDevice'), response_id) AS d,
           d ->> '$.NetworkDeviceGroupList[*]' AS device_groups
    FROM readable
    WHERE resource = 'networkdevice'
    GROUP BY 1
)
SELECT id, d ->> 'name' AS name, d ->> 'description' AS description, d ->> 'profileName' AS profile_name,
       CAST(d ->> 'coaPort' AS INTEGER) AS coa_port,
       CASE WHEN json_type(d, '$.NetworkDeviceIPList') = 'ARRAY' THEN list_transform(
           json_extract(d, '$.NetworkDeviceIPList[*]'), lambda ip: (ip ->> 'ipaddress') || '/' || (ip ->> 'mask')
       ) END AS ip_masks,
       list_filter(device_groups, lambda g: starts_with(g, 'Location#'))[1][10:] AS location,
       list_filter(device_groups, lambda g: starts_with(g, 'Device Type#'))[1][13:] AS device_type
FROM details SEMI JOIN listed USING (id)
