-- Each job's last success and the errors after it.
WITH ordered AS (
    SELECT *, row_number() OVER backwards AS runs_ago,
           status = 'error' AND count(*) FILTER (status = 'done') OVER backwards = 0 AS is_new_error
    FROM load_runs
    WINDOW backwards AS (PARTITION BY job_name, source_env ORDER BY created_at DESC, run_id DESC)
),
jobs AS (
    SELECT job_name, source_env, arg_min(status, runs_ago) AS last_status,
           max(created_at) FILTER (status = 'done') AS last_done_at, count(*) FILTER (is_new_error) AS errors_since,
           first(error_message ORDER BY runs_ago) FILTER (is_new_error) AS last_error
    FROM ordered GROUP BY ALL
)
SELECT *, (epoch_us((SELECT max(created_at) FROM load_runs)) - epoch_us(last_done_at)) // 3600000000 AS age_hours
FROM jobs
