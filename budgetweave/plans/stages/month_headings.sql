-- uses: final_values
SELECT month_num, sum(final_value) AS final_value, upper(any_value(caption)) AS heading,
       any_value(caption) AS caption
FROM (
    SELECT *,
           string_split(
               'Jan Fev Mar Abr Mai Jun Jul Ago Set Out Nov Dez', ' '
           )[greatest(month_num, 0)]
               AS caption
    FROM final_values
)
GROUP BY month_num
