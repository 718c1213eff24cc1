SELECT CAST(loaded_at AS DATE) - back AS window_start, level1, count(*) AS row_count,
       count(*) FILTER (posting_date IS NULL OR level3 IS NULL OR amount IS NULL)
           AS incomplete_rows,
       coalesce(sum(amount), 0) AS amount
FROM (SELECT *, unnest([0, 1, 2, 3, 4, 5, 6]) AS back FROM ledger_entries)
GROUP BY ALL
