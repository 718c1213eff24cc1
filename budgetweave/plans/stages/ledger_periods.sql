-- uses: labelled_ledger
SELECT year_num, month_num, count(*) AS row_count, coalesce(sum(amount), 0) AS amount
FROM labelled_ledger
GROUP BY ALL
