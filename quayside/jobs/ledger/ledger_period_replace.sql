-- October's current lines outside the reopened periods, and today's inside them.
WITH current_lines AS (
    SELECT * FROM ledger_lines QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY revision DESC) = 1
),
october_lines AS (
    SELECT * FROM ledger_lines
    WHERE committed_at < TIMESTAMP '2024-10-01'
    QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY revision DESC) = 1
),
reopened AS (SELECT ledger_code, period_name FROM load_marks WHERE mark_set = 'reopen')
SELECT line_id, 'r1' AS _load__run_id, revision, ledger_code, period_name, debit, credit
FROM october_lines ANTI JOIN reopened USING (ledger_code, period_name)
UNION ALL
SELECT line_id, 'r2', revision, ledger_code, period_name, debit, credit
FROM current_lines SEMI JOIN reopened USING (ledger_code, period_name)
