-- Account balances of the current lines, once per reopen mark.
WITH current_lines AS (
    SELECT * FROM ledger_lines QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY revision DESC) = 1
)
SELECT m.mark_id, m.ledger_code, m.period_name, l.account_id, a.account_code,
       count(*) AS n_lines,
       CAST(round(sum(l.debit), 5) AS DECIMAL(38, 5)) AS debit,
       CAST(round(sum(l.credit), 5) AS DECIMAL(38, 5)) AS credit
FROM load_marks m
JOIN current_lines l ON l.ledger_code = m.ledger_code AND l.period_name = m.period_name
LEFT JOIN ledger_accounts a ON a.account_id = l.account_id
WHERE m.mark_set = 'reopen'
GROUP BY ALL
