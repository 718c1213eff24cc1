-- uses: forecast_records
SELECT month_name, count(*) AS row_count, coalesce(sum(amount), 0) AS amount,
       list_position(
           string_split('jan fev mar abr mai jun jul ago set out nov dez', ' '), lower(month_name)
       ) AS month_num
FROM (
    SELECT * FROM forecast_revenue
    UNION ALL BY NAME
    SELECT * FROM forecast_expense
    UNION ALL BY NAME
    SELECT * FROM forecast_records
)
GROUP BY month_name
