-- Folded Oracle names. By Unicode's rules a dotted capital I keeps its dot, which lower() alone would drop.
WITH folded AS (
    SELECT *, replace(replace(replace(lower(replace(source_name, 'İ', 'i' || chr(775))),
                                      'æ', 'ae'), 'ø', 'o'), 'å', 'a') AS name
    FROM source_columns WHERE source_kind = 'oracle'
),
checked AS (SELECT *, if(regexp_full_match(name, '[a-z_][a-z0-9_]*'), name, NULL) AS target_name FROM folded)
SELECT table_id, described_at, column_no, source_name, target_name,
       CASE WHEN target_name IS NULL THEN 'invalid'
            WHEN count(*) OVER (PARTITION BY table_id, described_at, target_name) > 1 THEN 'clash' END AS problem
FROM checked
