-- The lines of every period that has an unposted journal.
SELECT line_id, revision, journal_id, ledger_code, period_name,
       CAST(round(debit, 5) AS DECIMAL(38, 5)) AS debit,
       CAST(round(credit, 5) AS DECIMAL(38, 5)) AS credit,
       'prod' AS _load__source_env, 'r1' AS _load__run_id, 'open_periods' AS _load__job_name,
       '1' AS _load__version, TIMESTAMP '2025-03-01' AS _load__load_time
FROM ledger_lines
JOIN (SELECT DISTINCT ledger_code, period_name FROM ledger_journals WHERE status = 'U') USING (ledger_code, period_name)
