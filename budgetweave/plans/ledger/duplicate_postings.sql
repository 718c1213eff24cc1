-- uses: ledger_upsert
SELECT entry_id, lag(entry_id) OVER alike AS previous_entry_id, org_unit, level4, posting_date,
       amount,
       CAST(posting_date - lag(posting_date) OVER alike AS INTEGER) AS days_apart
FROM ledger_upsert
WHERE posting_date IS NOT NULL AND org_unit IS NOT NULL AND level4 IS NOT NULL AND amount <> 0
WINDOW alike AS (PARTITION BY org_unit, level4, amount ORDER BY posting_date, entry_id)
QUALIFY days_apart <= 3
