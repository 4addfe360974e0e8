-- The old history, and the invoices above production's mark.
SELECT * EXCLUDE (_load__raw) FROM invoice_history
UNION ALL
SELECT invoice_id, invoice_no, supplier_id, status, amount, modified_at,
       'prod', 'next', 'invoices', '2', TIMESTAMP '2025-03-01'
FROM invoices
JOIN (SELECT max(modified_at) AS mark FROM invoice_history WHERE _load__source_env = 'prod')
  ON mark IS NULL OR modified_at > mark
