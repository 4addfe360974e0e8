-- Three runs that each read from a week below the mark and add the revisions not loaded yet.
WITH revisions AS (SELECT DISTINCT line_id, revision, account_id, updated_at, committed_at FROM ledger_lines),
after_r1 AS (
    SELECT *, 'r1' AS _load__run_id, false AS was_late FROM revisions WHERE committed_at < TIMESTAMP '2024-04-01'
),
after_r2 AS (
    SELECT * FROM after_r1
    UNION ALL
    SELECT r.*, 'r2', coalesce(r.updated_at <= mark, false)
    FROM (SELECT * FROM revisions ANTI JOIN after_r1 USING (line_id, revision)) r
    JOIN (SELECT max(updated_at) AS mark FROM after_r1) ON coalesce(r.updated_at >= mark - INTERVAL 7 DAY, true)
    WHERE r.committed_at < TIMESTAMP '2024-10-01'
),
after_r3 AS (
    SELECT * FROM after_r2
    UNION ALL
    SELECT r.*, 'r3', coalesce(r.updated_at <= mark, false)
    FROM (SELECT * FROM revisions ANTI JOIN after_r2 USING (line_id, revision)) r
    JOIN (SELECT max(updated_at) AS mark FROM after_r2) ON coalesce(r.updated_at >= mark - INTERVAL 7 DAY, true)
)
SELECT line_id, revision, account_id, updated_at, _load__run_id, was_late FROM after_r3
