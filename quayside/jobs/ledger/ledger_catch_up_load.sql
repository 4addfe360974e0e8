-- Each row with the 90-day window that loads it; a window starts at the first stamp after the one before.
WITH RECURSIVE windows AS (
    SELECT 1 AS run_no, min(updated_at) AS window_start FROM ledger_lines
    UNION ALL
    SELECT run_no + 1, (SELECT min(updated_at) FROM ledger_lines WHERE updated_at >= window_start + INTERVAL 90 DAY)
    FROM windows WHERE window_start IS NOT NULL
)
SELECT line_id, revision, updated_at, run_no, window_start
FROM ledger_lines
JOIN windows ON CASE WHEN updated_at IS NULL THEN run_no = 1
                     ELSE updated_at >= window_start AND updated_at < window_start + INTERVAL 90 DAY END
