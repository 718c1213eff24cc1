-- uses: report_rows
WITH shown AS (
    SELECT *, sum(final_value) OVER (PARTITION BY section, group_name, is_total) AS period_total
    FROM report_rows
    WHERE month_num <= 10
), cells AS (
    PIVOT shown
    ON month_name IN ('jan', 'fev', 'mar', 'abr', 'mai', 'jun', 'jul', 'ago', 'set', 'out')
    USING sum(actual) AS exec, sum(planned) AS plan, sum(forecast) AS prev
    GROUP BY section, group_name, is_total, period_total
)
SELECT section,
       CAST(row_number() OVER (PARTITION BY section ORDER BY is_total, group_name) AS INTEGER)
           AS row_no,
       group_name,
       list_transform(
           [COLUMNS('.*_(exec|plan|prev)$|period_total')::DOUBLE],
           lambda v: replace(CASE WHEN coalesce(v, 0) = 0 THEN '-'
                                  WHEN abs(v) >= 1e6 THEN printf('%.1fM', v / 1e6)
                                  WHEN abs(v) >= 1e3 THEN printf('%.1fk', v / 1e3)
                                  ELSE printf('%.0f', v)
                             END, '.', ',')
       )[1] AS "\0",
       is_total
FROM (SELECT * EXCLUDE (period_total), period_total FROM cells)
