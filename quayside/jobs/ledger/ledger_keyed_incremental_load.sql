-- Three runs that each take the visible rows above their own ledger's mark.
WITH coded AS (SELECT * FROM ledger_lines WHERE ledger_code IS NOT NULL),
after_r1 AS (SELECT *, 'r1' AS _load__run_id FROM coded WHERE committed_at < TIMESTAMP '2024-04-01'),
after_r2 AS (
    SELECT * FROM after_r1
    UNION ALL
    SELECT coded.*, 'r2'
    FROM coded LEFT JOIN (SELECT ledger_code, max(updated_at) AS mark FROM after_r1 GROUP BY ALL) USING (ledger_code)
    WHERE committed_at < TIMESTAMP '2024-10-01' AND (mark IS NULL OR updated_at > mark)
),
after_r3 AS (
    SELECT * FROM after_r2
    UNION ALL
    SELECT coded.*, 'r3'
    FROM coded LEFT JOIN (SELECT ledger_code, max(updated_at) AS mark FROM after_r2 GROUP BY ALL) USING (ledger_code)
    WHERE mark IS NULL OR updated_at > mark
)
SELECT line_id, revision, ledger_code, account_id, updated_at, _load__run_id FROM after_r3
