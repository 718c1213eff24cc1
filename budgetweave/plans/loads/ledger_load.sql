-- uses: labelled_ledger
SELECT entry_id, posting_date, year_num, month_num, flow, group_name, level4, org_unit, amount,
       loaded_at
FROM labelled_ledger
WHERE flow IS NOT NULL AND posting_date IS NOT NULL AND amount IS NOT NULL
