-- The invoices with their integers as decimals, stamped by the run that is not refused.
SELECT * EXCLUDE (due_date, scan_score)
         REPLACE (CAST(invoice_id AS DECIMAL(19, 0)) AS invoice_id, CAST(supplier_id AS DECIMAL(19, 0)) AS supplier_id,
                  CAST(terms_days AS DECIMAL(10, 0)) AS terms_days),
       'prod' AS _load__source_env, 'r1' AS _load__run_id, 'invoices' AS _load__job_name,
       '1' AS _load__version, TIMESTAMP '2025-03-01' AS _load__load_time
FROM invoices
