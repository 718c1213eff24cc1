-- uses: monthly_summary
SELECT month_num, final_value, if(final_value >= 0, 'positive', 'negative') AS result_sign
FROM monthly_summary
