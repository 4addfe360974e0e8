-- Each invoice as a record with semicolons and minimal quoting.
SELECT invoice_id,
       array_to_string(
           [CASE WHEN regexp_matches(field, '[;"\r\n]') THEN '"' || replace(field, '"', '""') || '"'
                 ELSE coalesce(field, '') END
            FOR field IN [CAST(invoice_id AS VARCHAR), invoice_no, supplier_name, status,
                          CAST(amount AS VARCHAR), remark]],
           ';') AS csv_record
FROM invoices
