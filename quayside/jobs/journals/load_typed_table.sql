-- The journals under names that are no identifiers.
SELECT journal_id, title AS "Journal Title", control_total AS "Beløp NOK", posted_at FROM ledger_journals
