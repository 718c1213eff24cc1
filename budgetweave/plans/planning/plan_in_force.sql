-- uses: plan_load, ledger_load, snapshot_dates
WITH in_force AS (
    SELECT year_num, month_num, snapshot_name
    FROM (
        SELECT *, unnest(range(1, 13)) AS month_num
        FROM (SELECT DISTINCT year_num, snapshot_name FROM plan_load)
    )
    JOIN snapshot_dates USING (snapshot_name)
    WHERE (year(taken), month(taken)) <= (year_num, month_num)
    QUALIFY row_number() OVER (
        PARTITION BY year_num, month_num ORDER BY taken DESC, snapshot_name DESC
    ) = 1
), compared AS (
    SELECT flow, group_name, year_num, month_num, coalesce(p.amount, 0) AS planned,
           coalesce(a.amount, 0) AS actual
    FROM (
        SELECT flow, group_name, year_num, month_num, sum(amount) AS amount
        FROM plan_load SEMI JOIN in_force USING (year_num, month_num, snapshot_name)
        GROUP BY ALL
    ) p
    FULL JOIN (
        SELECT flow, group_name, year_num, month_num, sum(amount) AS amount
        FROM ledger_load
        WHERE group_name IS NOT NULL
        GROUP BY ALL
    ) a USING (flow, group_name, year_num, month_num)
)
SELECT flow, group_name, compared.year_num, compared.month_num, snapshot_name, planned, actual,
       actual - planned AS variance_amount
FROM compared LEFT JOIN in_force USING (year_num, month_num)
