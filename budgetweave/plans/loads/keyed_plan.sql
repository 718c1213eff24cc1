-- Every row of both plans, with its normalised nature and its month as a number.
SELECT *,
       regexp_replace(upper(nature), '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS nature_key,
       CASE WHEN TRY_CAST(month_text AS DOUBLE) % 1 = 0
            THEN TRY_CAST(TRY_CAST(month_text AS DOUBLE) AS INTEGER)
       END AS month_num
FROM (
    SELECT *, 'despesa' AS table_flow FROM plan_expense
    UNION ALL BY NAME
    SELECT *, 'receita' AS table_flow FROM plan_revenue
)
