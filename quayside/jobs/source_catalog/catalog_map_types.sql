-- The three type mappings, applied to every described column.
WITH mapped AS (
    SELECT table_id, described_at, column_no,
           CASE source_kind
               WHEN 'oracle' THEN CASE source_type WHEN 'NUMBER' THEN 'number' WHEN 'DATE' THEN 'datetime'
                                                   ELSE 'varchar' END
               WHEN 'mssql' THEN CASE WHEN source_type IN ('bool', 'bit') THEN 'boolean'
                                      WHEN source_type = 'datetime' THEN 'datetime'
                                      WHEN source_type IN ('int', 'Decimal') THEN 'number'
                                      WHEN source_type = 'str' THEN 'varchar' END
               WHEN 'export' THEN 'varchar'
           END AS target_type,
           if(source_kind = 'oracle' AND coalesce(num_precision, 0) = 0, 38, num_precision) AS target_precision,
           if(source_kind = 'oracle' AND coalesce(num_scale, -1) < 0, 5, num_scale) AS target_scale
    FROM source_columns
),
judged AS (
    SELECT *, CASE WHEN target_type IS NULL THEN 'unmapped'
                   WHEN target_type <> 'number' THEN NULL
                   WHEN target_precision BETWEEN 1 AND 38 AND target_scale BETWEEN 0 AND target_precision THEN NULL
                   ELSE 'bad_shape' END AS problem
    FROM mapped
)
SELECT *, count(problem) OVER (PARTITION BY table_id, described_at) = 0 AS table_ok FROM judged
