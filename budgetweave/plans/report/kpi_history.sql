-- uses: report_sources, labelled_ledger
WITH fixed AS (
    SELECT struct_pack(as_of_month, flow, group_name, month_num) AS key, source, amount
    FROM (SELECT *, unnest(range(1, 13)) AS as_of_month FROM report_sources)
), actuals AS (
    SELECT struct_pack(as_of_month, flow, group_name, month_num) AS key, sum(amount) AS actual
    FROM (SELECT *, unnest(range(1, 13)) AS as_of_month FROM labelled_ledger WHERE year_num = 2026)
    WHERE CAST(loaded_at AS DATE) <= last_day(make_date(2026, as_of_month, 1))
    GROUP BY key, level3, CASE WHEN flow = 'receita' THEN level4 END
), resolved AS (
    SELECT key.*,
           CASE WHEN forecast > 0 THEN greatest(forecast, actual)
                WHEN coalesce(forecast, 0) = 0 AND actual <> 0 THEN actual
                ELSE planned
           END AS final_value
    FROM (
        SELECT *
        FROM actuals
        FULL JOIN (SELECT key, amount AS planned FROM fixed WHERE source = 'planned') USING (key)
        FULL JOIN (SELECT key, amount AS forecast FROM fixed WHERE source = 'forecast') USING (key)
    )
    WHERE key.month_num <= 12
)
SELECT CAST(as_of_month AS INTEGER) AS as_of_month,
       coalesce(sum(final_value) FILTER (flow = 'receita'), 0) AS revenue_total,
       coalesce(sum(final_value) FILTER (flow = 'despesa'), 0) AS expense_total,
       revenue_total - expense_total AS net_result,
       net_result - lag(net_result) OVER (ORDER BY as_of_month) AS net_change
FROM range(1, 13) months(as_of_month)
LEFT JOIN resolved USING (as_of_month)
GROUP BY as_of_month
