-- Each current line counted towards its account and every account above it.
WITH RECURSIVE above AS (
    SELECT account_id AS posted_id, account_id, account_code, parent_id FROM ledger_accounts
    UNION
    SELECT above.posted_id, parent.account_id, parent.account_code, parent.parent_id
    FROM above JOIN ledger_accounts parent ON parent.account_id = above.parent_id
),
current_lines AS (
    SELECT * FROM ledger_lines QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY revision DESC) = 1
)
SELECT above.account_id, period_name, account_code, count(*) AS n_lines,
       count(*) FILTER (above.account_id = posted_id) AS n_own,
       coalesce(sum(debit), 0) AS debit, coalesce(sum(credit), 0) AS credit
FROM current_lines l JOIN above ON above.posted_id = l.account_id
GROUP BY ALL
