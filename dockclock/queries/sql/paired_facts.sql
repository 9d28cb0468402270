-- The measured facts, once for each target that applies to them.
SELECT
    f.*,
    coalesce(o.target_days, 5) AS target_days,
    f.turnaround_hours // 24 <= coalesce(o.target_days, 5) AS met
FROM measured_facts f
LEFT JOIN ola o ON lower(rtrim(o.frequency, ' ')) = lower(f.frequency)
