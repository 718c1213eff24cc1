-- uses: flows_side_by_side, monthly_summary
SELECT * FROM flows_side_by_side JOIN monthly_summary USING (month_num)
