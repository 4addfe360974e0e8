-- The invoices with their integers as decimals.
SELECT * EXCLUDE (due_date, scan_score)
         REPLACE (CAST(invoice_id AS DECIMAL(19, 0)) AS invoice_id, CAST(supplier_id AS DECIMAL(19, 0)) AS supplier_id,
                  CAST(terms_days AS DECIMAL(10, 0)) AS terms_days)
FROM invoices
