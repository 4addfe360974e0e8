-- Each journal as a JSON object under its mapped names, with the amount and the time as strings.
WITH spelled AS (
    SELECT journal_id, period_name AS maned, title, CAST(control_total AS VARCHAR) AS belop,
           replace(strftime(posted_at, '%Y-%m-%d %H:%M:%S.%f'), '.000000', '') AS posted_at
    FROM ledger_journals
)
SELECT journal_id,
       CAST(json_object('belop', belop, 'journal_id', journal_id, 'maned', maned, 'posted_at', posted_at,
                        'title', title) AS VARCHAR) AS raw,
       title AS raw_title, belop AS raw_belop, posted_at AS raw_posted_at,
       concat_ws(',', if(belop IS NULL, 'belop', NULL), if(maned IS NULL, 'maned', NULL),
                 if(posted_at IS NULL, 'posted_at', NULL), if(title IS NULL, 'title', NULL)) AS null_keys
FROM spelled
