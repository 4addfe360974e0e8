-- The invoices above their own supplier's mark.
SELECT invoice_id, supplier_id, amount, modified_at, mark_ts
FROM invoices
JOIN (SELECT supplier_id, max(modified_at) AS mark_ts FROM invoice_history
      WHERE _load__source_env = 'prod' GROUP BY ALL) USING (supplier_id)
WHERE mark_ts IS NULL OR modified_at > mark_ts
