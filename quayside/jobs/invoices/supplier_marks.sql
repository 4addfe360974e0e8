-- Each supplier's last change in production's history.
SELECT supplier_id, max(modified_at) AS mark_ts
FROM invoice_history
WHERE _load__source_env = 'prod' AND supplier_id IS NOT NULL
GROUP BY ALL
