-- uses: keyed_plan
SELECT month_text, count(*) AS row_count, coalesce(sum(amount), 0) AS amount, month_num
FROM keyed_plan
GROUP BY ALL
