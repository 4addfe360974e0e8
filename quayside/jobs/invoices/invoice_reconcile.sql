-- The invoices whose last loaded row is not the source's.
WITH history AS (SELECT * FROM invoice_history WHERE _load__source_env = 'prod'),
target AS (SELECT * FROM history QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY _load__load_time DESC) = 1)
SELECT coalesce(s.invoice_id, t.invoice_id) AS invoice_id,
       CASE WHEN s.invoice_id IS NULL THEN 'deleted'
            WHEN (SELECT max(modified_at) FROM history) IS NULL
              OR s.modified_at > (SELECT max(modified_at) FROM history) THEN 'pending'
            WHEN t.invoice_id IS NULL THEN 'missing'
            WHEN s.modified_at IS DISTINCT FROM t.modified_at THEN 'stale'
            ELSE 'silent' END AS finding,
       s.amount AS source_amount, t.amount AS target_amount,
       s.modified_at AS source_modified, t.modified_at AS target_modified
FROM invoices s FULL JOIN target t ON t.invoice_id = s.invoice_id
WHERE s.invoice_id IS DISTINCT FROM t.invoice_id OR s.status IS DISTINCT FROM t.status
   OR s.amount IS DISTINCT FROM t.amount OR s.modified_at IS DISTINCT FROM t.modified_at
