-- The step log with folded names and canonical paths.
SELECT
    tenant, dataset_id,
    lower(rtrim(function_name, ' ')) AS function_name,
    lower(rtrim(s.in_name, ' ')) AS in_name,
    replace(lower(rtrim(in_folder || '\' || s.in_name, ' ')), 'y:\', '\\share\') AS in_path,
    replace(lower(rtrim(out_folder || '\' || out_name, ' ')), 'y:\', '\\share\') AS out_path,
    in_created_at, in_size, started_at
FROM step_log s
