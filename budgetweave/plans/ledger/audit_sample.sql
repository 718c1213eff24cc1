-- Lists the selection points, and gives each to the first entry whose running total reaches it.
-- uses: ledger_upsert
WITH population AS (
    SELECT entry_id, amount, sum(abs(amount)) OVER (ORDER BY entry_id) AS running_total
    FROM ledger_upsert
    WHERE year(posting_date) = 2026 AND amount <> 0
      AND level1 IN ('DESPESAS', 'DESPESAS EXCLUSIVAS DO ORÇAMENTO')
), points AS (
    SELECT unnest(generate_series(50000, max(running_total)::BIGINT, 100000)) AS point
    FROM population
)
SELECT entry_id, amount, running_total, count(*) AS hit_count
FROM points ASOF JOIN population ON point <= running_total
GROUP BY ALL
