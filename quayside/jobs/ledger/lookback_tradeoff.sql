-- For each look-back, how many of the rows that a strict nightly mark misses lie within it or have no stamp.
WITH days AS (SELECT CAST(committed_at AS DATE) AS day, max(updated_at) AS greatest FROM ledger_lines GROUP BY ALL),
marks AS (SELECT day, (SELECT max(greatest) FROM days earlier WHERE earlier.day < days.day) AS mark_ts FROM days),
late AS (
    SELECT DISTINCT line_id, revision, ledger_code, updated_at, mark_ts
    FROM ledger_lines JOIN marks ON day = CAST(committed_at AS DATE)
    WHERE mark_ts IS NOT NULL AND (updated_at IS NULL OR updated_at <= mark_ts)
)
SELECT ledger_code, lookback_days, count(*) AS n_late,
       count(*) FILTER (updated_at IS NULL OR updated_at >= mark_ts - to_days(lookback_days)) AS n_caught,
       count(*) FILTER (updated_at < mark_ts - to_days(lookback_days)) AS n_still_missed
FROM (SELECT *, unnest([0, 1, 3, 7, 30, 90]) AS lookback_days FROM late)
GROUP BY ALL
