-- Each row that a report section shows, once for its group and once for the total row.
-- uses: reconcile, monthly_summary
WITH shown AS (
    SELECT flow AS section, * EXCLUDE (flow) FROM reconcile WHERE group_name IS NOT NULL
    UNION ALL
    SELECT 'resumo', * FROM monthly_summary
)
SELECT *,
       string_split('jan fev mar abr mai jun jul ago set out nov dez', ' ')[greatest(month_num, 0)]
           AS month_name
FROM (
    SELECT *, false AS is_total FROM shown
    UNION ALL
    SELECT * REPLACE ('TOTAL GERAL' AS group_name), true FROM shown
)
