-- uses: report_rows
SELECT section,
       CAST(row_number() OVER (PARTITION BY section ORDER BY is_total, group_name) AS INTEGER)
           AS row_no,
       group_name, coalesce(COLUMNS('.*_(exec|plan|prev)$'), 0) AS "\0", period_total, is_total
FROM (
    PIVOT (
        SELECT *, sum(final_value) OVER (PARTITION BY section, group_name, is_total) AS period_total
        FROM report_rows
    )
    ON month_name IN (
        'jan', 'fev', 'mar', 'abr', 'mai', 'jun', 'jul', 'ago', 'set', 'out', 'nov', 'dez'
    )
    USING sum(actual) AS exec, sum(planned) AS plan, sum(forecast) AS prev
    GROUP BY section, group_name, is_total, period_total
)
