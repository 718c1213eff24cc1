-- Walks through each set of like entries with an explicit stack of the open positive ones.
-- uses: ledger_upsert
WITH RECURSIVE sequenced AS (
    SELECT entry_id, org_unit, level4, posting_date, amount, min(entry_id) OVER alike AS set_id,
           row_number() OVER (alike ORDER BY posting_date, amount DESC, entry_id) AS step
    FROM ledger_upsert
    WHERE posting_date IS NOT NULL AND org_unit IS NOT NULL AND level4 IS NOT NULL AND amount <> 0
    WINDOW alike AS (PARTITION BY org_unit, level4, abs(amount))
), walk(set_id, step, stack, cancelled) AS (
    SELECT DISTINCT set_id, 0::BIGINT, []::BIGINT[], NULL::BIGINT FROM sequenced WHERE amount < 0
    UNION ALL
    SELECT s.set_id, s.step, if(amount > 0, list_prepend(entry_id, stack), stack[2:]), stack[1]
    FROM walk w JOIN sequenced s ON s.set_id = w.set_id AND s.step = w.step + 1
)
SELECT s.entry_id, s.org_unit, s.level4, s.posting_date, s.amount, cancelled AS original_entry_id,
       CAST(s.posting_date - original.posting_date AS INTEGER) AS days_open
FROM sequenced s
JOIN walk USING (set_id, step)
LEFT JOIN sequenced original ON original.entry_id = cancelled
WHERE s.amount < 0
