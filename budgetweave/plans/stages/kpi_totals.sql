-- uses: reconcile
SELECT coalesce(sum(final_value) FILTER (flow = 'receita'), 0) AS revenue_total,
       coalesce(sum(final_value) FILTER (flow = 'despesa'), 0) AS expense_total,
       revenue_total - expense_total AS net_result
FROM reconcile
