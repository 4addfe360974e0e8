-- Chains walked outwards from their originals; a journal that none reaches is in or behind a loop.
WITH RECURSIVE chains AS (
    SELECT journal_id, journal_id AS original_id, 0 AS depth,
           CASE WHEN corrects_id IS NULL THEN 'original' ELSE 'purged' END AS chain_end
    FROM ledger_journals
    WHERE corrects_id IS NULL OR corrects_id NOT IN (SELECT journal_id FROM ledger_journals)
    UNION ALL
    SELECT j.journal_id, c.original_id, c.depth + 1, c.chain_end
    FROM chains c JOIN ledger_journals j ON j.corrects_id = c.journal_id
)
SELECT journal_id, original_id, depth, coalesce(chain_end, 'loop') AS chain_end,
       nullif(count(original_id) OVER (PARTITION BY original_id), 0) AS chain_size
FROM ledger_journals LEFT JOIN chains USING (journal_id)
