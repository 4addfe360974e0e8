-- One row per staged file of any run, prefixed and stamped.
SELECT run_id AS src_run_id, source_env AS src_source_env, CAST(staged.file_no AS DECIMAL(19, 0)) AS src_file_no,
       CAST(staged.n_rows AS DECIMAL(19, 0)) AS src_n_rows, CAST(staged.size_bytes AS DECIMAL(19, 0)) AS src_size_bytes,
       'prod' AS _load__source_env, 'r1' AS _load__run_id, 'custom' AS _load__job_name,
       '1' AS _load__version, TIMESTAMP '2025-03-01' AS _load__load_time
FROM (SELECT run_id, source_env, unnest(batches) AS staged FROM load_runs)
WHERE staged IS NOT NULL
