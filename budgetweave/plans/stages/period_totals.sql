-- uses: reconcile
SELECT flow, group_name, sum(final_value) AS period_total
FROM reconcile
WHERE group_name IS NOT NULL
GROUP BY ALL
