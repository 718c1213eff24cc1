-- uses: ledger_load
SELECT flow, org_unit, group_name, year_num, month_num, sum(amount) AS amount,
       count(*) AS row_count,
       max(loaded_at) AS last_loaded_at
FROM ledger_load
GROUP BY ALL
