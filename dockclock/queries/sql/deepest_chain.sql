SELECT DISTINCT ON (tenant, dataset_id, in_path, out_path)
    tenant, dataset_id, in_path, out_path, function_name, root_name, depth
FROM step_chains
ANTI JOIN failed_tenants USING (tenant)
ORDER BY depth DESC, root_name NULLS LAST, function_name
