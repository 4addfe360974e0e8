-- The history keeps the first run's rows; the snapshot has all journals after r2 and none after r3.
SELECT unnest(['r2', 'r3']) AS after_run, 'history' AS table_role, journal_id, status,
       CAST(NULL AS VARCHAR) AS title, 'r1' AS _load__run_id
FROM ledger_journals WHERE created_at < TIMESTAMP '2024-07-01'
UNION ALL
SELECT 'r2', 'snapshot', journal_id, status, title, 'r2' FROM ledger_journals
