-- Each load's rows, compared with the same invoice's row in the load before.
WITH compared AS (
    SELECT *, CASE WHEN row_number() OVER by_load = 1 THEN 'new'
                   WHEN status IS DISTINCT FROM lag(status) OVER by_load
                     OR amount IS DISTINCT FROM lag(amount) OVER by_load
                     OR modified_at IS DISTINCT FROM lag(modified_at) OVER by_load THEN 'changed'
                   ELSE 'same' END AS kind
    FROM (SELECT *, count(*) AS n_stored FROM invoice_history GROUP BY ALL)
    WINDOW by_load AS (PARTITION BY invoice_id ORDER BY _load__load_time)
),
loads AS (
    SELECT _load__run_id, _load__load_time, CAST(sum(n_stored) AS BIGINT) AS n_rows,
           CAST(sum(n_stored) - count(*) AS BIGINT) AS n_copies, count(*) FILTER (kind = 'new') AS n_new,
           count(*) FILTER (kind = 'changed') AS n_changed, count(*) FILTER (kind = 'same') AS n_same
    FROM compared GROUP BY ALL
)
SELECT *, (SELECT max(modified_at) FROM invoice_history h
           WHERE h._load__load_time <= loads._load__load_time) AS mark_after
FROM loads
