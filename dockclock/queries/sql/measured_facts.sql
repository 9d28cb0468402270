-- The facts that the reports count, with the label under which they are shown.
SELECT *, coalesce(nullif(frequency, ''), 'Adhoc') AS label
FROM build_facts
WHERE turnaround_hours <> 0
