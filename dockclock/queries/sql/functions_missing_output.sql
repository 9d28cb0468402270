SELECT tenant, lower(rtrim(s.function_name, ' ')) AS function_name, count(*) AS n_steps
FROM step_log s
WHERE in_name IS NOT NULL AND out_name IS NULL
    AND lower(rtrim(s.function_name, ' ')) <> 'inventory-ftp'
GROUP BY 1, 2
