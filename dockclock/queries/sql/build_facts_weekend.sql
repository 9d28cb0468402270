SELECT
    tenant, monday_start_hours AS turnaround_hours, frequency, path, map_name, in_path,
    input_created_at, raw_created_at, split_created_at, ftp_landed_at, load_end
FROM monday_start_facts
