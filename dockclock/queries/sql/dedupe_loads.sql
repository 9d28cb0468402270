SELECT
    tenant, path, file_size,
    lower(rtrim(a.source_file_name, ' ')) AS source_file_name,
    min(lower(rtrim(map_name, ' '))) AS map_name,
    max(records_written) AS records_written,
    min(load_start) AS load_start,
    min(load_end) AS load_end
FROM attempts a
JOIN reporting_period ON a.load_start BETWEEN first_day AND last_day
WHERE NOT contains(path, 'sunset')
GROUP BY 1, 2, 3, 4
