SELECT strftime(s.timestamp, '%Y-%m-%d %H:%M:%S') AS "timestamp", node_name, cpu_count AS cpus,
       concat(ltrim(CAST(cpu_utilization AS VARCHAR), '0'), '%') AS cpu_util,
       concat(format('{:>7}', ltrim(CAST(memory_utilization AS VARCHAR), '0')), '%') AS memory_disk,
       concat(round(diskspace_root), '%') AS root_disk, concat(round(diskspace_boot), '%') AS boot_disk,
       concat(round(diskspace_opt), '%') AS opt_disk, concat(round(diskspace_storedconfig), '%') AS config_disk,
       concat(round(diskspace_tmp), '%') AS tmp_disk
FROM system_summary s
WHERE s.timestamp > TIMESTAMP '2024-01-30 23:59:59' - INTERVAL 1 HOUR
