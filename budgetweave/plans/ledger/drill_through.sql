-- uses: ledger_load
SELECT flow, group_name, month_num,
       CAST(row_number() OVER (cell ORDER BY abs(amount) DESC, entry_id, posting_date, amount)
           AS INTEGER) AS posting_rank,
       entry_id, posting_date, amount, count(*) OVER cell AS cell_rows,
       sum(amount) OVER cell AS cell_amount
FROM ledger_load
WHERE year_num = 2026
WINDOW cell AS (PARTITION BY flow, group_name, month_num)
QUALIFY posting_rank <= 5
