-- uses: labelled_ledger
SELECT untrimmed_group AS group_name, month_num, sum(amount) AS amount
FROM labelled_ledger
WHERE flow = 'receita' AND year_num = 2026
GROUP BY level4, level3, untrimmed_group, month_num
