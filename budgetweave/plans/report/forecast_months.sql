SELECT flow,
       regexp_replace(upper(nullif(group_name, '')), '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS group_name,
       list_position(
           string_split('jan fev mar abr mai jun jul ago set out nov dez', ' '), lower(month_name)
       ) AS month_num,
       amount
FROM (
    SELECT 'receita' AS flow, * FROM forecast_revenue
    UNION ALL
    SELECT 'despesa', * FROM forecast_expense
)
