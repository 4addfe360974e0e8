-- Each journal once for each of the two loads that are accepted.
SELECT journal_id, ledger_code, period_name, status, title, unnest(['r1', 'r2']) AS _load__run_id
FROM ledger_journals
