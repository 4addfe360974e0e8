-- Each description of a table against the one before it.
WITH steps AS (
    SELECT table_id, described_at, lag(described_at) OVER (PARTITION BY table_id ORDER BY described_at) AS earlier_at
    FROM (SELECT DISTINCT table_id, described_at FROM source_columns)
    QUALIFY earlier_at IS NOT NULL
),
named AS (
    SELECT * FROM source_columns
    QUALIFY row_number() OVER (PARTITION BY table_id, described_at, source_name ORDER BY column_no) = 1
),
later AS (SELECT * FROM named SEMI JOIN steps USING (table_id, described_at)),
earlier AS (
    SELECT c.* REPLACE (s.described_at AS described_at)
    FROM named c JOIN steps s ON s.table_id = c.table_id AND s.earlier_at = c.described_at
)
SELECT table_id, described_at, source_name,
       CASE WHEN e.column_no IS NULL THEN 'added' WHEN l.column_no IS NULL THEN 'dropped'
            WHEN e.source_type <> l.source_type OR e.num_precision IS DISTINCT FROM l.num_precision
              OR e.num_scale IS DISTINCT FROM l.num_scale THEN 'retyped'
            WHEN e.column_no <> l.column_no THEN 'moved' END AS change_kind,
       e.column_no AS old_no, l.column_no AS new_no, e.source_type AS old_type, l.source_type AS new_type
FROM earlier e FULL JOIN later l USING (table_id, described_at, source_name)
WHERE change_kind IS NOT NULL
