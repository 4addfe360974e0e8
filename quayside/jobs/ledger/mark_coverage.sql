-- How many backfill windows cover each row, summed up per ledger and month.
WITH covered AS (
    SELECT l.ledger_code, CAST(date_trunc('month', l.updated_at) AS DATE) AS month_start,
           (SELECT count(*) FROM load_marks m
            WHERE m.mark_set = 'backfill' AND m.ledger_code = l.ledger_code
              AND (m.after_ts IS NULL OR l.updated_at > m.after_ts)
              AND (m.until_ts IS NULL OR l.updated_at <= m.until_ts)) AS n_marks
    FROM ledger_lines l
)
SELECT ledger_code, month_start, count(*) AS n_rows,
       count(*) FILTER (n_marks = 0) AS n_skipped,
       count(*) FILTER (n_marks = 1) AS n_once,
       count(*) FILTER (n_marks > 1) AS n_repeated,
       CAST(sum(n_marks) AS BIGINT) AS n_extracted
FROM covered
GROUP BY ALL
