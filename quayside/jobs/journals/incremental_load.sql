-- What each run brings in per ledger: the first the journals created before July, the second the rest.
SELECT CASE WHEN created_at < TIMESTAMP '2024-07-01' THEN 'r1' ELSE 'r2' END AS _load__run_id, ledger_code,
       count(*) AS n_journals, coalesce(sum(control_total), 0) AS control_sum, max(created_at) AS last_created
FROM ledger_journals
GROUP BY ALL
