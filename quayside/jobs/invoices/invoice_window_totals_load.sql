-- Each run's window of a supplier's stamps, with the totals of the invoices that lie in it now.
WITH marks AS (
    SELECT _load__run_id AS mark_run, supplier_id, min(modified_at) AS from_ts, max(modified_at) AS to_ts,
           count(DISTINCT invoice_id) AS n_loaded
    FROM invoice_history
    WHERE _load__source_env = 'prod' AND supplier_id IS NOT NULL
    GROUP BY ALL
)
SELECT marks.*, count(invoice_id) AS n_invoices, count(DISTINCT status) AS n_statuses, sum(amount) AS amount
FROM marks LEFT JOIN invoices ON invoices.supplier_id = marks.supplier_id AND modified_at BETWEEN from_ts AND to_ts
GROUP BY ALL
