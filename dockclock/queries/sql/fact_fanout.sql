SELECT
    tenant, path, n_loads, count(*) AS n_facts,
    min(turnaround_hours) AS min_hours, max(turnaround_hours) AS max_hours,
    count(DISTINCT in_path) AS n_inputs, count(DISTINCT lower(frequency)) AS n_frequencies
FROM build_facts
JOIN (SELECT tenant, path, count(*) AS n_loads FROM dedupe_loads GROUP BY 1, 2) USING (tenant, path)
GROUP BY 1, 2, 3
HAVING n_facts > n_loads
