-- Each invoice's last loaded row, merged with the source's present state.
WITH target AS (
    SELECT * FROM invoice_history WHERE _load__source_env = 'prod'
    QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY _load__load_time DESC) = 1
)
SELECT s.invoice_id, s.invoice_no, s.supplier_id, s.status, s.amount, s.modified_at,
       CASE WHEN t.invoice_id IS NULL THEN 'insert'
            WHEN s.invoice_no IS DISTINCT FROM t.invoice_no OR s.supplier_id IS DISTINCT FROM t.supplier_id
              OR s.status IS DISTINCT FROM t.status OR s.amount IS DISTINCT FROM t.amount
              OR s.modified_at IS DISTINCT FROM t.modified_at THEN 'update'
            ELSE 'keep' END AS last_action,
       CASE WHEN last_action = 'keep' THEN t._load__run_id ELSE 'merge' END AS _load__run_id
FROM invoices s LEFT JOIN target t ON t.invoice_id = s.invoice_id
UNION ALL
SELECT invoice_id, invoice_no, supplier_id, status, amount, modified_at, 'delete', 'merge'
FROM target ANTI JOIN invoices USING (invoice_id)
