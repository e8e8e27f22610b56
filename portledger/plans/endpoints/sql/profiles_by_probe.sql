SELECT source,
       count(*) FILTER (endpoint_profile = 'Netrova-Device') AS netrova_device,
       count(*) FILTER (endpoint_profile = 'Pelmora-Workstation') AS pelmora_workstation,
       count(*) FILTER (endpoint_profile = 'Norvane-Workstation') AS norvane_workstation,
       count(*) FILTER (endpoint_profile = 'Tuskal-Workstation') AS tuskal_workstation,
       count(*) FILTER (endpoint_profile = 'Virtola-Device') AS virtola_device,
       count(*) FILTER (endpoint_profile = 'Norvane10-Workstation') AS norvane10_workstation,
       count(*) FILTER (endpoint_profile = 'Norvane11-Workstation') AS norvane11_workstation,
       count(*) FILTER (endpoint_profile = 'Inkaro-Device') AS inkaro_device
FROM profiled_endpoints_summary
GROUP BY 1
