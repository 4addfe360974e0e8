-- Each row once for every backfill window that it lies in.
SELECT m.mark_id, l.line_id, l.revision, l.ledger_code, l.account_id, l.updated_at, 'backfill' AS _load__run_id
FROM load_marks m
JOIN ledger_lines l ON l.ledger_code = m.ledger_code
WHERE m.mark_set = 'backfill'
  AND (m.after_ts IS NULL OR l.updated_at > m.after_ts)
  AND (m.until_ts IS NULL OR l.updated_at <= m.until_ts)
