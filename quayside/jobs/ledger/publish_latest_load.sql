-- Each row shows in the latest-load table once, after the run that first sees it.
SELECT CASE WHEN committed_at < TIMESTAMP '2024-07-01' THEN 'r1' ELSE 'r2' END AS after_run,
       line_id, revision, committed_at, after_run AS _load__run_id
FROM ledger_lines
