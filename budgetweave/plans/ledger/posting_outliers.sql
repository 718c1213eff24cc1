WITH centred AS (
    SELECT entry_id, level4, amount, median_amount,
           abs(amount::DECIMAL(38, 4) - median_amount) AS gap
    FROM ledger_entries
    JOIN (
        SELECT level4,
               list(amount ORDER BY amount NULLS LAST)[(count(amount) + 1) // 2] AS median_amount
        FROM ledger_entries
        GROUP BY level4
        HAVING count(amount) >= 30
    ) USING (level4)
    WHERE amount IS NOT NULL
)
SELECT entry_id, level4, amount, median_amount, median_deviation
FROM centred
JOIN (
    SELECT level4, list(gap ORDER BY gap)[(count(*) + 1) // 2] AS median_deviation
    FROM centred
    GROUP BY level4
) USING (level4)
WHERE median_deviation > 0 AND gap > 20 * median_deviation
