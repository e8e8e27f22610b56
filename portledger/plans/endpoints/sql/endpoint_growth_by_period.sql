WITH periods AS (
    SELECT grain, strftime(date_trunc(grain, create_time), '%Y-%m-%d %H:%M:%S') AS period, count(*) AS created,
           count(*) FILTER (regexp_matches(mac_address, '^.[26AaEe]')) AS random_macs
    FROM (SELECT *, unnest(['year', 'quarter', 'month', 'day', 'hour', 'minute']) AS grain FROM endpoints_data)
    GROUP BY 1, 2
)
SELECT *, CAST(sum(created) OVER (PARTITION BY grain ORDER BY period) AS BIGINT) AS cumulative FROM periods
