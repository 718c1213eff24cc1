-- Each month with rows speaks for itself and for the six months after it.
-- uses: ledger_load
WITH months AS (
    SELECT org_unit, level4, (year_num - 2026) * 12 + month_num AS t, sum(amount) AS amount
    FROM ledger_load
    WHERE flow = 'despesa' AND org_unit IS NOT NULL AND level4 IS NOT NULL
    GROUP BY ALL
)
SELECT org_unit, level4, CAST(t + back AS INTEGER) AS month_num,
       max(amount) FILTER (back = 1) AS last_amount,
       list(amount ORDER BY amount)[3] AS typical_amount
FROM (SELECT *, unnest(range(0, 7)) AS back FROM months)
WHERE month_num BETWEEN 1 AND 9
GROUP BY org_unit, level4, month_num
HAVING count(*) = 6 AND min(back) = 1
