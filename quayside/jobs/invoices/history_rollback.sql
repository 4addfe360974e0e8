-- The invoices with rows in runs that read the test system, and their last row in any other run.
WITH flagged AS (
    SELECT *, _load__run_id IN (SELECT _load__run_id FROM invoice_history WHERE _load__source_env = 'test') AS is_bad
    FROM invoice_history
),
affected AS (
    SELECT invoice_id, count(*) FILTER (is_bad) AS n_removed, count(*) FILTER (NOT is_bad) AS n_left,
           arg_max(is_bad, _load__load_time) AS was_current
    FROM flagged GROUP BY ALL HAVING bool_or(is_bad)
),
fallback AS (
    SELECT * FROM flagged WHERE NOT is_bad
    QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY _load__load_time DESC) = 1
)
SELECT affected.*, status, amount, _load__run_id FROM affected LEFT JOIN fallback USING (invoice_id)
