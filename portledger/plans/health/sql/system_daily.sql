SELECT CAST(CAST(timestamp AS DATE) AS TIMESTAMP) AS datetime, node_name AS node, avg(cpu_utilization) AS cpu_avg,
       CAST(max(cpu_utilization) AS DOUBLE) AS cpu_max, max(cpu_count) AS cpus, avg(memory_utilization) AS mem_avg,
       CAST(max(memory_utilization) AS DOUBLE) AS mem_max
FROM system_summary
GROUP BY 1, 2
