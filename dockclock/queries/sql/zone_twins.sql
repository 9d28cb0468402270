SELECT
    tenant, file_name, file_size,
    min(landed_at) FILTER (zone_name = 'raw') AS raw_landed_at,
    min(landed_at) FILTER (zone_name = 'split') AS split_landed_at,
    min(landed_at) FILTER (zone_name = 'ftp') AS ftp_landed_at,
    count(*) AS n_rows
FROM prepare_inventory
GROUP BY 1, 2, 3
HAVING bool_or(zone_name = 'raw') AND bool_or(zone_name = 'split')
