-- uses: final_values
SELECT * FROM final_values ORDER BY flow, month_num NULLS LAST, group_name NULLS LAST
