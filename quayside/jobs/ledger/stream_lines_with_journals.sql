-- The lines committed from an hour before to 30 days after their journal was created.
SELECT l.line_id, l.revision, l.journal_id, l.committed_at, j.origin, j.created_at, a.account_code
FROM ledger_lines l
JOIN ledger_journals j ON j.journal_id = l.journal_id
LEFT JOIN ledger_accounts a ON a.account_id = l.account_id
WHERE l.committed_at BETWEEN j.created_at - INTERVAL 1 HOUR AND j.created_at + INTERVAL 30 DAY
