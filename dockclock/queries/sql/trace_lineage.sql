SELECT DISTINCT tenant, root_name, root_path, dataset_id, in_path, out_path, depth
FROM step_chains
ANTI JOIN failed_tenants USING (tenant)
