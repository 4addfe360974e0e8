-- Runs per day, and the volume and speed of those that finished with file statistics.
WITH runs AS (
    SELECT *, [entry FOR entry IN batches IF entry IS NOT NULL] AS files,
           status = 'done' AND stopped_at > started_at AND len(files) > 0 AS is_measured
    FROM load_runs
),
days AS (
    SELECT CAST(created_at AS DATE) AS run_date, source_env, source_kind, count(*) AS n_runs,
           count(*) FILTER (status = 'error') AS n_errors, count(*) FILTER (is_measured) AS n_measured,
           CAST(coalesce(sum(len(files)) FILTER (is_measured), 0) AS BIGINT) AS n_files,
           CAST(coalesce(sum(list_sum([f.n_rows FOR f IN files])) FILTER (is_measured), 0) AS BIGINT) AS n_rows,
           CAST(coalesce(sum(list_sum([f.size_bytes FOR f IN files])) FILTER (is_measured), 0) AS BIGINT) AS size_bytes,
           sum(epoch_us(stopped_at) - epoch_us(started_at)) FILTER (is_measured) / 1e6 AS total_seconds
    FROM runs GROUP BY ALL
)
SELECT * EXCLUDE (total_seconds), n_rows / total_seconds AS rows_per_second FROM days
