-- Runs from October on, against the median and the median absolute deviation of their job's earlier runs.
WITH runs AS (
    SELECT run_id, job_name, created_at < TIMESTAMP '2024-10-01' AS is_past,
           CAST(coalesce(list_sum([entry.n_rows FOR entry IN batches]), 0) AS BIGINT) AS n_rows
    FROM load_runs WHERE status = 'done' AND source_env = 'prod' AND len(batches) > 0
),
usual AS (
    SELECT job_name, median(CAST(n_rows AS DOUBLE)) AS usual_rows
    FROM runs WHERE is_past GROUP BY ALL HAVING count(*) >= 5
),
learned AS (
    SELECT job_name, usual_rows, median(abs(n_rows - usual_rows)) AS usual_spread
    FROM runs JOIN usual USING (job_name) WHERE is_past GROUP BY ALL
)
SELECT run_id, job_name, n_rows, usual_rows, usual_spread,
       CASE WHEN usual_rows IS NULL THEN 'unknown' WHEN n_rows < usual_rows - 5 * usual_spread THEN 'low'
            WHEN n_rows > usual_rows + 5 * usual_spread THEN 'high' ELSE 'normal' END AS verdict
FROM runs LEFT JOIN learned USING (job_name)
WHERE NOT is_past
