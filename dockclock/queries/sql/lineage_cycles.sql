SELECT
    there.tenant, there.origin AS path, min(there.path) AS loop_id, count(*) AS n_paths,
    EXISTS (
        SELECT 1 FROM prepare_steps s
        WHERE s.tenant = there.tenant AND s.in_path = there.origin AND s.out_path = there.origin
    ) AS self_link
FROM descendants there
JOIN descendants back
    ON back.tenant = there.tenant AND back.origin = there.path AND back.path = there.origin
GROUP BY there.tenant, there.origin
