WITH ranged AS (
    SELECT date_trunc('hour', timestamp) AS hour, id - min(id) OVER () AS place,
           max(id) OVER () + 1 - min(id) OVER () AS ids
    FROM radius_accounting
), batched AS (
    SELECT hour, CAST(place >= ids // 3 AS BIGINT) + CAST(place >= 2 * ids // 3 AS BIGINT) AS batch FROM ranged
), clocks AS (
    SELECT batch, max(max(hour)) OVER (ORDER BY batch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest
    FROM batched
    GROUP BY batch
)
SELECT batch, count(*) AS rows_read, count(*) FILTER (newest IS NULL OR hour >= newest - INTERVAL 1 HOUR) AS counted,
       count(*) FILTER (hour < newest - INTERVAL 1 HOUR) AS late
FROM batched JOIN clocks USING (batch)
GROUP BY batch
