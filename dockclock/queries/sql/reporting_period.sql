-- The month that is reported on.
SELECT TIMESTAMP '2024-01-01' AS first_day, TIMESTAMP '2024-01-31' AS last_day
