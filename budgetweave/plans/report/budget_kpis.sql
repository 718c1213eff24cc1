-- uses: kpi_totals
SELECT *,
       'R$ ' || translate(format('{:,.2f}', revenue_total::DOUBLE), ',.', '.,') AS revenue_text,
       'R$ ' || translate(format('{:,.2f}', expense_total::DOUBLE), ',.', '.,') AS expense_text,
       'R$ ' || translate(format('{:,.2f}', net_result::DOUBLE), ',.', '.,') AS net_text,
       if(net_result >= 0, 'positive', 'negative') AS result_sign,
       'Dez' AS month_label
FROM kpi_totals
