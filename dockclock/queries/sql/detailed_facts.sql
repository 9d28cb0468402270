-- The facts together with the landing and the three schedules behind them.
SELECT
    l.*,
    by_step.schedule AS step_schedule,
    by_job.schedule AS job_schedule,
    by_pattern.schedule AS pattern_schedule,
    date_diff('hour', l.landed_at, l.load_end) AS turnaround_hours,
    rtrim(coalesce(step_schedule, job_schedule, pattern_schedule), ' ') AS frequency
FROM load_landings l
LEFT JOIN dataset_schedules by_step
    ON by_step.tenant = l.tenant AND by_step.dataset_id = l.dataset_id
LEFT JOIN prepare_jobs j ON j.tenant = l.tenant AND j.path = l.path
LEFT JOIN dataset_schedules by_job ON by_job.tenant = l.tenant AND by_job.dataset_id = j.dataset_id
LEFT JOIN schedule_via_pattern by_pattern
    ON by_pattern.tenant = l.tenant AND by_pattern.path = l.path
    AND by_pattern.file_size IS NOT DISTINCT FROM l.file_size
    AND by_pattern.source_file_name IS NOT DISTINCT FROM l.source_file_name
WHERE l.tenant IN (SELECT tenant FROM tenants WHERE active)
