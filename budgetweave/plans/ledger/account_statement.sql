-- uses: ledger_upsert
SELECT entry_id, level4, posting_date, amount, row_number() OVER account AS line_no,
       sum(amount) OVER account AS balance
FROM ledger_upsert
WHERE posting_date IS NOT NULL AND amount IS NOT NULL
WINDOW account AS (PARTITION BY level4 ORDER BY posting_date, entry_id)
