-- uses: ledger_load
WITH months AS (
    SELECT struct_pack(flow, org_unit, group_name) AS series, year_num, month_num,
           year_num * 12 + month_num AS t, sum(amount) AS actual
    FROM ledger_load
    GROUP BY ALL
)
SELECT series.*, * EXCLUDE (series)
FROM (
    SELECT series, m.year_num, m.month_num, m.actual,
           max(earlier.actual) FILTER (earlier.t = m.t - 12) AS prior_year_actual,
           (m.actual - prior_year_actual) / nullif(abs(prior_year_actual), 0) AS change_rate,
           sum(earlier.actual) FILTER (earlier.t > m.t - 12) AS trailing_year
    FROM months m JOIN months earlier USING (series)
    WHERE earlier.t BETWEEN m.t - 12 AND m.t
    GROUP BY series, m.year_num, m.month_num, m.actual
)
