-- uses: reconcile
SELECT 'SUPERÁVIT/DÉFICIT' AS group_name, month_num,
       sum(if(flow = 'receita', planned, -planned)) AS planned,
       sum(if(flow = 'receita', actual, -actual)) AS actual,
       sum(if(flow = 'receita', forecast, -forecast)) AS forecast,
       sum(if(flow = 'receita', final_value, -final_value)) AS final_value
FROM reconcile
GROUP BY month_num
