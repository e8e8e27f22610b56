SELECT id, timestamp, node_name, identity_store, authentication_protocol, response_time
FROM radius_authentications
WHERE timestamp > TIMESTAMP '2024-01-30 23:59:59' - INTERVAL 30 DAY
  AND response_time IS NOT NULL
  AND response_time > ALL (
      SELECT response_time
      FROM radius_authentications
      WHERE response_time IS NOT NULL
        AND timestamp > TIMESTAMP '2024-01-30 23:59:59' - INTERVAL 31 DAY
        AND timestamp <= TIMESTAMP '2024-01-30 23:59:59' - INTERVAL 30 DAY
  )
