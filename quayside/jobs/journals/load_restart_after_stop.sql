-- Wherever the load stopped, the history has every journal once and the latest load those of r2.
WITH loaded AS (
    SELECT *, CASE WHEN created_at < TIMESTAMP '2024-07-01' THEN 'r1' ELSE 'r2' END AS _load__run_id
    FROM ledger_journals
),
stored AS (
    SELECT *, 'history' AS table_role FROM loaded
    UNION ALL
    SELECT *, 'latest' FROM loaded WHERE _load__run_id = 'r2'
),
counted AS (
    SELECT table_role, _load__run_id, ledger_code, count(*) AS n_rows, count(DISTINCT journal_id) AS n_journals,
           coalesce(sum(control_total), 0) AS control_sum
    FROM stored GROUP BY ALL
)
SELECT unnest(['staged', 'appended', 'set_aside', 'swapped']) AS stop_point, * FROM counted
