-- The ledger after a trip through CSV, where only the raw copy tells empty text from null.
SELECT line_id, revision, account_id, debit, credit,
       nullif(l.currency, '') AS currency, nullif(l.description, '') AS description, committed_at,
       l.description AS raw_description,
       'prod' AS _load__source_env, 'r1' AS _load__run_id, 'ledger_csv' AS _load__job_name,
       '1' AS _load__version, TIMESTAMP '2025-03-01' AS _load__load_time
FROM ledger_lines l
