-- The journals under folded names, with the key as a decimal and the TIMESTAMP column as text.
SELECT CAST(journal_id AS DECIMAL(19, 0)) AS journal_id, period_name AS maned, status, title,
       control_total AS belop, created_at AS fort,
       replace(strftime(posted_at, '%Y-%m-%d %H:%M:%S.%f'), '.000000', '') AS posted_at
FROM ledger_journals
