-- The journals under folded names.
SELECT journal_id, period_name AS maned, status, title, control_total AS belop, created_at AS fort, posted_at
FROM ledger_journals
