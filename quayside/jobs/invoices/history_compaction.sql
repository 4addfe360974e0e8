-- The last 90 days without copies, and before them each invoice's last row per environment.
WITH aged AS (
    SELECT DISTINCT *,
           _load__load_time >= (SELECT max(_load__load_time) FROM invoice_history) - INTERVAL 90 DAY AS is_recent
    FROM invoice_history
)
SELECT invoice_id, _load__load_time, _load__source_env, _load__run_id, status, amount, modified_at
FROM aged
QUALIFY is_recent
     OR row_number() OVER (PARTITION BY invoice_id, _load__source_env, is_recent ORDER BY _load__load_time DESC) = 1
