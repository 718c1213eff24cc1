-- uses: labelled_ledger
SELECT upper(level3) AS group_name, month_num, sum(amount) AS amount
FROM labelled_ledger
WHERE flow = 'despesa' AND year_num = 2026
GROUP BY level3, month_num
