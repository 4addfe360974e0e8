-- Runs of consecutive loads with the same supplier, status and amount.
WITH loads AS (
    SELECT *, CAST(row_number() OVER by_load = 1
                   OR supplier_id IS DISTINCT FROM lag(supplier_id) OVER by_load
                   OR status IS DISTINCT FROM lag(status) OVER by_load
                   OR amount IS DISTINCT FROM lag(amount) OVER by_load AS INTEGER) AS starts_version
    FROM (SELECT DISTINCT * FROM invoice_history WHERE _load__source_env = 'prod')
    WINDOW by_load AS (PARTITION BY invoice_id ORDER BY _load__load_time)
),
versions AS (
    SELECT invoice_id, version_no, supplier_id, status, amount, min(_load__load_time) AS valid_from, count(*) AS n_loads
    FROM (SELECT *, sum(starts_version) OVER (PARTITION BY invoice_id ORDER BY _load__load_time) AS version_no
          FROM loads)
    GROUP BY ALL
)
SELECT invoice_id, CAST(version_no AS INTEGER) AS version_no, supplier_id, status, amount, valid_from,
       lead(valid_from) OVER (PARTITION BY invoice_id ORDER BY valid_from) AS valid_to, n_loads
FROM versions
