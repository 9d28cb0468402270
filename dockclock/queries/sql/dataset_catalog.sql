SELECT
    d.tenant, d.dataset_id, d.schedule, d.dataset_name,
    x.detail_id, x.detail_name, x.file_pattern, x.file_ext,
    m.map_id, m.map_name, m.map_folder, m.server_name, m.database_name, m.table_name, m.adv_tracking
FROM datasets d
JOIN dataset_details x ON x.tenant = d.tenant AND x.dataset_id = d.dataset_id
JOIN maps m ON m.tenant = x.tenant AND m.detail_id = x.detail_id
WHERE m.active
