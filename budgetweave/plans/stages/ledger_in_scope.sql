-- uses: labelled_ledger
SELECT entry_id, posting_date, flow, level1, level3, level4, amount
FROM labelled_ledger
WHERE flow IS NOT NULL AND year_num = 2026
