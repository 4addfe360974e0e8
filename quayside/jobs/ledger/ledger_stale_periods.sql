-- The periods whose loaded rows are not exactly the source's, compared row by row.
WITH sides AS (
    SELECT line_id, revision, ledger_code, period_name, account_id, cost_centre, debit, credit, currency, updated_at,
           count(*) FILTER (side = 'target') AS in_target, count(*) FILTER (side = 'source') AS in_source
    FROM (
        SELECT *, 'target' AS side FROM ledger_replica
        UNION ALL BY NAME
        SELECT * REPLACE (round(debit, 5) AS debit, round(credit, 5) AS credit), 'source' AS side
        FROM ledger_lines
    )
    GROUP BY ALL
)
SELECT ledger_code, period_name, CAST(sum(in_target) AS BIGINT) AS target_rows,
       CAST(sum(in_source) AS BIGINT) AS source_rows,
       CASE WHEN sum(in_target) = 0 THEN 'new' WHEN sum(in_source) = 0 THEN 'gone' ELSE 'changed' END AS finding
FROM sides
GROUP BY ledger_code, period_name
HAVING bool_or(in_target <> in_source)
