-- uses: keyed_plan
SELECT nature, count(*) AS row_count, coalesce(sum(amount), 0) AS amount, nature_key
FROM keyed_plan
GROUP BY ALL
