-- uses: ledger_load
SELECT flow, group_name, year_num, month_num,
       count(*) FILTER (NOT late) AS on_time_rows,
       coalesce(sum(amount) FILTER (NOT late), 0) AS on_time_amount,
       count(*) FILTER (late) AS late_rows,
       coalesce(sum(amount) FILTER (late), 0) AS late_amount
FROM (
    SELECT *, loaded_at >= make_date(year_num, month_num, 11) + INTERVAL 1 MONTH AS late
    FROM ledger_load
)
GROUP BY ALL
