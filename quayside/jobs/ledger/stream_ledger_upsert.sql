-- Each line's highest revision.
SELECT line_id, revision, journal_id, period_name, account_id, cost_centre, debit, credit, updated_at
FROM ledger_lines
QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY revision DESC) = 1
