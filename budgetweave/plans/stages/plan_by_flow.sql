-- uses: map_plan
SELECT * REPLACE (lower(flow) AS flow) FROM map_plan WHERE lower(flow) IN ('receita', 'despesa')
