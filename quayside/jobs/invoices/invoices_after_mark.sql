-- The invoices above the mark of production's history.
SELECT invoice_id, invoice_no, supplier_id, status, amount, modified_at
FROM invoices
JOIN (SELECT max(modified_at) AS mark FROM invoice_history WHERE _load__source_env = 'prod')
  ON mark IS NULL OR modified_at > mark
