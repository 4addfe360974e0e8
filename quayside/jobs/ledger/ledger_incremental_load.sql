-- Three runs that each take the visible rows above the mark. A fourth finds nothing above it, unless there
-- is no stamp at all to give it one.
WITH after_r1 AS (
    SELECT *, 'r1' AS run_id, TIMESTAMP '2024-04-01' AS load_time
    FROM ledger_lines WHERE committed_at < TIMESTAMP '2024-04-01'
),
after_r2 AS (
    SELECT * FROM after_r1
    UNION ALL
    SELECT l.*, 'r2', TIMESTAMP '2024-10-01'
    FROM ledger_lines l JOIN (SELECT max(updated_at) AS mark FROM after_r1) ON mark IS NULL OR updated_at > mark
    WHERE committed_at < TIMESTAMP '2024-10-01'
),
after_r3 AS (
    SELECT * FROM after_r2
    UNION ALL
    SELECT l.*, 'r3', TIMESTAMP '2025-03-01'
    FROM ledger_lines l JOIN (SELECT max(updated_at) AS mark FROM after_r2) ON mark IS NULL OR updated_at > mark
),
after_r4 AS (
    SELECT * FROM after_r3
    UNION ALL
    SELECT l.*, 'r4', TIMESTAMP '2025-03-02'
    FROM ledger_lines l JOIN (SELECT max(updated_at) AS mark FROM after_r3) ON mark IS NULL OR updated_at > mark
)
SELECT line_id, revision, account_id, description, updated_at,
       CAST(round(h.debit, 5) AS DECIMAL(38, 5)) AS debit,
       CAST(round(h.credit, 5) AS DECIMAL(38, 5)) AS credit,
       h.debit AS raw_debit,
       'prod' AS _load__source_env, run_id AS _load__run_id, 'ledger' AS _load__job_name,
       '1' AS _load__version, load_time AS _load__load_time
FROM after_r4 h
