SELECT DISTINCT r.entry_id AS reversal_entry_id, o.entry_id AS original_entry_id
FROM ledger_entries r
JOIN ledger_entries o ON r.org_unit = o.org_unit AND r.level4 = o.level4 AND r.amount = -o.amount
WHERE r.amount < 0 AND r.entry_id <> o.entry_id
  AND o.loaded_at BETWEEN r.loaded_at - INTERVAL 720 HOURS AND r.loaded_at + INTERVAL 720 HOURS
