-- Every ledger row under folded names and mapped types.
SELECT CAST(line_id AS DECIMAL(19, 0)) AS linje_id,
       CAST(revision AS DECIMAL(10, 0)) AS revisjon,
       period_name AS maned,
       cost_centre AS baerer,
       description AS tekst,
       CAST(round(debit, 5) AS DECIMAL(38, 5)) AS debetbelop,
       CAST(round(credit, 5) AS DECIMAL(38, 5)) AS kreditbelop,
       currency AS valuta,
       updated_at AS endret,
       replace(strftime(committed_at, '%Y-%m-%d %H:%M:%S.%f'), '.000000', '') AS overfort
FROM ledger_lines
