SELECT tenant, dataset_id, min(rtrim(c.schedule, ' ')) AS schedule
FROM dataset_catalog c
GROUP BY tenant, dataset_id, lower(rtrim(c.schedule, ' '))
