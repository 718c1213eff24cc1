WITH versions AS (
    SELECT *
    FROM ledger_entries
    QUALIFY row_number() OVER (
        PARTITION BY entry_id, loaded_at ORDER BY amount DESC NULLS LAST,
        posting_date DESC NULLS LAST
    ) = 1
)
SELECT entry_id, loaded_at, lag(amount) OVER entry AS old_amount, amount AS new_amount,
       lag(posting_date) OVER entry AS old_date, posting_date AS new_date
FROM versions
WINDOW entry AS (PARTITION BY entry_id ORDER BY loaded_at)
QUALIFY row_number() OVER entry > 1
    AND (old_amount IS DISTINCT FROM new_amount OR old_date IS DISTINCT FROM new_date)
