-- The journals after a trip through CSV, which makes empty text null.
SELECT * REPLACE (nullif(ledger_code, '') AS ledger_code, nullif(period_name, '') AS period_name,
                  nullif(origin, '') AS origin, nullif(status, '') AS status, nullif(title, '') AS title)
FROM ledger_journals
