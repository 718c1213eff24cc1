-- uses: reconcile
SELECT flow, group_name, month_num,
       'R$ ' || translate(
           format('{:,.2f}', COLUMNS('planned|actual|forecast|final_value')::DOUBLE), ',.', '.,'
       ) AS "\0"
FROM reconcile
