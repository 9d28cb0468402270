-- Every chain of steps, followed to one step beyond the depth limit.
WITH RECURSIVE chains AS (
    SELECT
        tenant, in_name AS root_name, in_path AS root_path,
        dataset_id, in_path, out_path, function_name, 1 AS depth
    FROM prepare_steps
    UNION
    SELECT
        c.tenant, c.root_name, c.root_path,
        s.dataset_id, s.in_path, s.out_path, s.function_name, c.depth + 1
    FROM chains c
    JOIN prepare_steps s ON s.tenant = c.tenant AND s.in_path = c.out_path
    WHERE c.depth <= 101
)
SELECT * FROM chains
