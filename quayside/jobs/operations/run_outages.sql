-- Unbroken series of failed runs per job, among the runs that ended.
WITH ended AS (
    SELECT *, count(*) FILTER (status = 'done') OVER backwards AS later_successes,
           min(created_at) FILTER (status = 'done') OVER backwards AS recovered_at
    FROM load_runs WHERE status IN ('done', 'error')
    WINDOW backwards AS (PARTITION BY job_name, source_env ORDER BY created_at DESC, run_id DESC)
)
SELECT job_name, source_env, first(run_id ORDER BY created_at, run_id) AS first_run_id,
       min(created_at) AS failing_since, recovered_at, count(*) AS n_errors,
       first(error_message ORDER BY created_at, run_id) AS first_error
FROM ended WHERE status = 'error'
GROUP BY job_name, source_env, later_successes, recovered_at
