-- uses: final_values
SELECT * FROM final_values WHERE month_num <= 12
