SELECT DISTINCT tenant, 'steps form a loop or a chain beyond the depth limit of 101' AS error_text
FROM step_chains
WHERE depth > 101
