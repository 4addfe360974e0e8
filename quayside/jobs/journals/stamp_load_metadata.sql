-- The journals with one run's audit columns.
SELECT *, 'prod' AS _load__source_env, 'r1' AS _load__run_id, 'journals' AS _load__job_name,
       '1' AS _load__version, TIMESTAMP '2025-03-01' AS _load__load_time
FROM ledger_journals
