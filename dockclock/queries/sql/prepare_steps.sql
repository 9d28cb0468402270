SELECT tenant, dataset_id, function_name, in_name, in_path, out_path, in_created_at, in_size
FROM logged_steps
JOIN reporting_period ON started_at > first_day - INTERVAL 5 DAY
WHERE function_name <> 'inventory-ftp'
