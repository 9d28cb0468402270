WITH entries AS (
    SELECT
        c.tenant, dataset_id, map_id, schedule, regex,
        lower(rtrim(file_ext, ' ')) AS ext,
        lower(rtrim(string_split(map_name, '\')[-1], ' '))
            .replace('.dtsx', '').replace('.tf.xml', '').replace('.map.xml', '')
            .rtrim(' ') AS map_key
    FROM dataset_catalog c
    JOIN wildcard_regexes w ON w.pattern = lower(rtrim(file_pattern, ' ')) AND w.any_run = '%*'
), keyed AS (
    SELECT
        *,
        replace(string_split(map_name, '\')[-1], '.dtsx', '').replace('.tf.xml', '')
            .replace('.map.xml', if(contains(map_name, '\'), '.map.xml', '')).rtrim(' ') AS map_key
    FROM dedupe_loads
)
SELECT tenant, path, file_size, source_file_name, dataset_id, map_id, schedule
FROM keyed
JOIN entries USING (tenant, map_key)
WHERE regexp_full_match(
    if(contains(path, '\'), replace(string_split(path, '\')[-1], '.' || ext, ''), path).rtrim(' '),
    regex)
