-- uses: ledger_load
WITH observations AS (
    SELECT flow, org_unit, group_name, month_num, (year_num - 2023) * 12 + month_num AS t,
           sum(amount)::DOUBLE AS y
    FROM ledger_load
    WHERE org_unit IS NOT NULL AND group_name IS NOT NULL AND t BETWEEN 1 AND 45
    GROUP BY ALL
), centred AS (
    SELECT *, avg(t) OVER same_month AS mean_t, avg(y) OVER same_month AS mean_y
    FROM observations
    WINDOW same_month AS (PARTITION BY flow, org_unit, group_name, month_num)
), fits AS (
    SELECT flow, org_unit, group_name, CAST(count(*) AS INTEGER) AS observed_months,
           regr_slope(y - mean_y, t - mean_t) AS slope
    FROM centred
    GROUP BY ALL
)
SELECT flow, org_unit, group_name, month_num, observed_months, slope,
       avg(y + slope * (36 + month_num - t)) AS predicted
FROM observations JOIN fits USING (flow, org_unit, group_name)
WHERE observed_months >= 24 AND month_num >= 10
GROUP BY ALL
