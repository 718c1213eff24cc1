-- uses: unit_reconcile
WITH shown AS (
    SELECT *,
           string_split('jan fev mar abr mai jun jul ago set out nov dez', ' ')[month_num]
               AS month_name,
           sum(final_value) OVER (PARTITION BY org_unit, group_name, is_total) AS period_total
    FROM (
        SELECT *, false AS is_total FROM unit_reconcile
        UNION ALL
        SELECT * REPLACE ('TOTAL GERAL' AS group_name), true FROM unit_reconcile
    )
)
SELECT org_unit,
       CAST(row_number() OVER (PARTITION BY org_unit ORDER BY is_total, group_name) AS INTEGER)
           AS row_no,
       group_name, coalesce(COLUMNS('.*_(exec|plan|prev)$'), 0) AS "\0", period_total, is_total
FROM (
    PIVOT shown
    ON month_name IN (
        'jan', 'fev', 'mar', 'abr', 'mai', 'jun', 'jul', 'ago', 'set', 'out', 'nov', 'dez'
    )
    USING sum(actual) AS exec, sum(planned) AS plan, sum(forecast) AS prev
    GROUP BY org_unit, group_name, is_total, period_total
)
