-- uses: labelled_ledger
WITH movements AS (
    SELECT CAST(depth AS INTEGER) AS depth, level1, CASE WHEN depth >= 2 THEN level3 END AS level3,
           CASE WHEN depth = 3 THEN level4 END AS level4, year_num, month_num,
           sum(greatest(amount, 0)) AS increases, sum(greatest(-amount, 0)) AS decreases
    FROM (SELECT *, unnest([1, 2, 3]) AS depth FROM labelled_ledger)
    WHERE posting_date IS NOT NULL AND amount IS NOT NULL
    GROUP BY ALL
)
SELECT depth, level1, level3, level4, year_num, month_num,
       coalesce(sum(increases - decreases) OVER (
           PARTITION BY depth, level1, level3, level4 ORDER BY year_num, month_num
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
       ), 0) AS opening_balance,
       increases, decreases, opening_balance + increases - decreases AS closing_balance
FROM movements
