-- uses: unit_months
SELECT *,
       actual - planned AS variance_amount,
       sum(planned) OVER so_far AS planned_ytd,
       sum(actual) OVER so_far AS actual_ytd,
       actual_ytd / nullif(planned_ytd, 0) AS execution_rate
FROM (
    SELECT org_unit, group_name, CAST(month_num AS INTEGER) AS month_num,
           coalesce(planned, 0) AS planned, coalesce(actual, 0) AS actual
    FROM (
        SELECT *, unnest(range(1, 13)) AS month_num
        FROM (SELECT DISTINCT org_unit, group_name FROM unit_months)
    )
    LEFT JOIN unit_months USING (org_unit, group_name, month_num)
)
WINDOW so_far AS (PARTITION BY org_unit, group_name ORDER BY month_num)
