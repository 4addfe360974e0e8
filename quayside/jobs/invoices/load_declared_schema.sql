-- The invoices in the declared order and types.
SELECT CAST(modified_at AS DATE) AS modified_at, invoice_id, CAST(NULL AS VARCHAR) AS approved_by,
       CAST(round(amount) AS DECIMAL(18, 0)) AS amount, CAST(terms_days AS VARCHAR) AS terms_days, status
FROM invoices
