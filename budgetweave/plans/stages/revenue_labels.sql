-- uses: labelled_ledger
SELECT level3, level4, count(*) AS row_count, coalesce(sum(amount), 0) AS amount,
       untrimmed_group AS group_name
FROM labelled_ledger
WHERE flow = 'receita'
GROUP BY ALL
