-- uses: pivot_report
SELECT section, row_no, group_name,
       list_transform(
           [COLUMNS('.*_(exec|plan|prev)$|period_total')::DOUBLE],
           lambda v: replace(CASE WHEN v = 0 THEN '-'
                                  WHEN abs(v) >= 1e6 THEN printf('%.1fM', v / 1e6)
                                  WHEN abs(v) >= 1e3 THEN printf('%.1fk', v / 1e3)
                                  ELSE printf('%.0f', v)
                             END, '.', ',')
       )[1] AS "\0",
       is_total
FROM pivot_report
