SELECT
    tenant, inventory_id, zone_name, path, folder, file_name, file_size,
    created_at, modified_at, landed_at
FROM scans
JOIN reporting_period ON created_at BETWEEN first_day - INTERVAL 5 DAY AND last_day
