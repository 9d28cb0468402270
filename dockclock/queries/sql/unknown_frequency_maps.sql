WITH states AS (
    SELECT
        tenant,
        lower(rtrim(string_split(map_name, '\')[-1], ' '))
            .replace('.dtsx', '').replace('.tf.xml', '').replace('.map.xml', '') AS short_name,
        if(bool_or(active), 'active', 'inactive') AS state
    FROM maps
    GROUP BY 1, 2
)
SELECT
    f.tenant, map_name, coalesce(state, 'unknown') AS map_state,
    count(*) AS n_facts, count(DISTINCT path) AS n_files, min(path) AS example_path
FROM build_facts f
LEFT JOIN states s
    ON s.tenant = f.tenant
    AND s.short_name = replace(string_split(map_name, '\')[-1], '.dtsx', '')
        .replace('.tf.xml', '').replace('.map.xml', '')
WHERE coalesce(frequency, '') = ''
GROUP BY 1, 2, 3
