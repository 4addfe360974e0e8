-- The ledger's numbers with precision 38 and scale 5 wherever the source leaves them open.
SELECT CAST(line_id AS DECIMAL(38, 0)) AS line_id,
       CAST(revision AS DECIMAL(15, 5)) AS revision,
       CAST(round(debit, 5) AS DECIMAL(38, 5)) AS debit,
       CAST(round(credit, 5) AS DECIMAL(38, 5)) AS credit
FROM ledger_lines
