-- uses: labelled_ledger
SELECT level1, month_num, count(*) AS row_count, sum(amount) AS amount
FROM labelled_ledger
WHERE year_num = 2026
GROUP BY ALL
