-- Totals per ledger and commit date, with copies counted once.
SELECT ledger_code, CAST(committed_at AS DATE) AS commit_date, count(*) AS n_rows,
       coalesce(sum(debit), 0) AS debit, coalesce(sum(credit), 0) AS credit,
       count(*) FILTER (committed_at > updated_at + INTERVAL 1 HOUR) AS n_late, max(updated_at) AS mark_ts
FROM (SELECT DISTINCT * FROM ledger_lines)
GROUP BY ALL
