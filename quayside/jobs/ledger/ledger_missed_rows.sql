-- The rows that are not above the greatest stamp committed on an earlier day.
WITH days AS (SELECT CAST(committed_at AS DATE) AS day, max(updated_at) AS greatest FROM ledger_lines GROUP BY ALL),
marks AS (SELECT day, (SELECT max(greatest) FROM days earlier WHERE earlier.day < days.day) AS mark_ts FROM days)
SELECT DISTINCT line_id, revision, ledger_code, updated_at, committed_at, mark_ts,
       CASE WHEN updated_at IS NULL THEN 'no_stamp' WHEN updated_at = mark_ts THEN 'tie' ELSE 'late' END AS reason
FROM ledger_lines JOIN marks ON day = CAST(committed_at AS DATE)
WHERE mark_ts IS NOT NULL AND (updated_at IS NULL OR updated_at <= mark_ts)
