WITH in_raw AS (
    SELECT * FROM prepare_inventory WHERE zone_name = 'raw'
), in_split AS (
    SELECT * FROM prepare_inventory WHERE zone_name = 'split'
)
SELECT
    l.tenant, l.path, l.file_size, l.source_file_name, l.map_name, l.load_end,
    step.dataset_id, step.in_path,
    input.created_at AS input_created_at,
    in_raw.created_at AS raw_created_at,
    in_split.created_at AS split_created_at,
    twin.ftp_landed_at,
    coalesce(input.landed_at, in_raw.landed_at, twin.raw_landed_at, in_split.landed_at)
        AS landed_at,
    CASE
        WHEN input.landed_at IS NOT NULL THEN 'input'
        WHEN in_raw.landed_at IS NOT NULL THEN 'raw'
        WHEN twin.raw_landed_at IS NOT NULL THEN 'twin'
        WHEN in_split.landed_at IS NOT NULL THEN 'split'
    END AS landing_source
FROM dedupe_loads l
ANTI JOIN failed_tenants USING (tenant)
LEFT JOIN repair_outputs step
    ON step.tenant = l.tenant AND step.out_path = replace(l.path, '_fixed.txt', '')
LEFT JOIN prepare_inventory input ON input.tenant = l.tenant AND input.path = step.in_path
LEFT JOIN in_raw ON in_raw.tenant = l.tenant AND in_raw.path = l.path
LEFT JOIN in_split ON in_split.tenant = l.tenant AND in_split.path = l.path
LEFT JOIN zone_twins twin
    ON twin.tenant = l.tenant AND twin.file_name = l.source_file_name
    AND twin.file_size = l.file_size
