-- Each posted journal under the first run that sees it, with the lines that were committed by then.
WITH loaded AS (
    SELECT journal_id, posted_at,
           CASE WHEN posted_at < TIMESTAMP '2024-04-01' THEN 'r1'
                WHEN posted_at < TIMESTAMP '2024-10-01' THEN 'r2' ELSE 'r3' END AS _load__run_id
    FROM ledger_journals
    WHERE posted_at IS NOT NULL
), lines AS (
    SELECT *, CASE WHEN committed_at < TIMESTAMP '2024-04-01' THEN 'r1'
                   WHEN committed_at < TIMESTAMP '2024-10-01' THEN 'r2' ELSE 'r3' END AS first_seen_by
    FROM ledger_lines
)
SELECT loaded.*, line_id, revision, debit, credit
FROM loaded LEFT JOIN lines ON lines.journal_id = loaded.journal_id AND first_seen_by <= _load__run_id
