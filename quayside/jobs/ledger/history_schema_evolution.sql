-- Every row with the columns that its run had.
WITH runs AS (
    SELECT *, CASE WHEN committed_at < TIMESTAMP '2024-05-01' THEN 'r1'
                   WHEN committed_at < TIMESTAMP '2024-09-01' THEN 'r2' ELSE 'r3' END AS run
    FROM ledger_lines
)
SELECT line_id, CAST(revision AS BIGINT) AS revision, if(run = 'r3', NULL, cost_centre) AS cost_centre,
       if(run = 'r1', CAST(CAST(debit AS DECIMAL(26, 5)) AS DECIMAL(29, 8)), CAST(debit AS DECIMAL(29, 8))) AS debit,
       if(run = 'r1', NULL, currency) AS currency, run AS _load__run_id
FROM runs
