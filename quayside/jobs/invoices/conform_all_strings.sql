-- The invoices as text.
SELECT CAST(invoice_id AS VARCHAR) AS invoice_id, invoice_no, CAST(supplier_id AS VARCHAR) AS supplier_id,
       supplier_name, cost_centre, status, CAST(amount AS VARCHAR) AS amount,
       CAST(terms_days AS VARCHAR) AS terms_days,
       CASE is_credit_note WHEN true THEN 'True' WHEN false THEN 'False' END AS is_credit_note, remark,
       replace(strftime(modified_at, '%Y-%m-%d %H:%M:%S.%f'), '.000000', '') AS modified_at,
       CAST(due_date AS VARCHAR) AS due_date, CAST(scan_score AS VARCHAR) AS scan_score
FROM invoices
