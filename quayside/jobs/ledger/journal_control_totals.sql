-- The journals whose header and current lines do not agree.
WITH current_lines AS (
    SELECT * FROM ledger_lines QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY revision DESC) = 1
),
journals AS (
    SELECT coalesce(j.journal_id, l.journal_id) AS journal_id, j.journal_id IS NOT NULL AS has_header, j.control_total,
           count(l.line_id) AS n_lines, coalesce(sum(l.debit), 0) AS debit, coalesce(sum(l.credit), 0) AS credit
    FROM ledger_journals j FULL JOIN current_lines l ON l.journal_id = j.journal_id
    GROUP BY ALL
)
SELECT journal_id,
       CASE WHEN NOT has_header THEN 'no_header' WHEN n_lines = 0 THEN 'no_lines'
            WHEN debit <> credit THEN 'unbalanced' WHEN control_total <> debit THEN 'wrong_total' END AS finding,
       n_lines, debit, credit, control_total
FROM journals
WHERE finding IS NOT NULL
