-- At the start of each month, every invoice's last row loaded before then.
WITH known AS (
    SELECT known_at, status, amount
    FROM generate_series(TIMESTAMP '2024-02-01', TIMESTAMP '2025-01-01', INTERVAL 1 MONTH) closes(known_at)
    JOIN invoice_history ON _load__load_time < known_at
    WHERE _load__source_env = 'prod'
    QUALIFY row_number() OVER (PARTITION BY known_at, invoice_id ORDER BY _load__load_time DESC) = 1
)
SELECT known_at, status, count(*) AS n_invoices, coalesce(sum(amount), 0) AS amount FROM known GROUP BY ALL
