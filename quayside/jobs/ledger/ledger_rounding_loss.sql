-- The effect of five decimals on the current lines' amounts and balances.
WITH current_lines AS (
    SELECT * FROM ledger_lines QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY revision DESC) = 1
)
SELECT ledger_code, period_name, currency,
       count(debit) + count(credit) AS n_amounts,
       count(*) FILTER (debit <> round(debit, 5)) + count(*) FILTER (credit <> round(credit, 5)) AS n_changed,
       CAST(greatest(max(abs(debit - round(debit, 5))), max(abs(credit - round(credit, 5))), 0) AS DECIMAL(38, 8))
           AS max_change,
       coalesce(sum(debit), 0) - coalesce(sum(credit), 0) AS source_balance,
       coalesce(sum(round(debit, 5)), 0) - coalesce(sum(round(credit, 5)), 0) AS loaded_balance
FROM current_lines
GROUP BY ALL
