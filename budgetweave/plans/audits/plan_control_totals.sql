-- uses: keyed_plan, keyed_mapping
WITH bridge AS (
    SELECT snapshot_name, year_num, sum(amount) AS source_amount,
           sum(amount) FILTER (k IS NULL) AS unmapped_amount,
           sum(amount) FILTER (k > 0 AND (month_num BETWEEN 1 AND 12) IS NOT TRUE)
               AS bad_month_amount,
           sum(amount * (k - 1)) FILTER (month_num BETWEEN 1 AND 12) AS repeated_amount
    FROM keyed_plan p
    LEFT JOIN (SELECT nature_key, count(*) AS k FROM keyed_mapping WHERE usable GROUP BY ALL) m
        ON p.nature_key IS NOT DISTINCT FROM m.nature_key
    WHERE snapshot_name IS NOT NULL AND year_num IS NOT NULL
    GROUP BY ALL
), loaded AS (
    SELECT snapshot_name, year_num, sum(amount) AS loaded_amount,
           sum(amount) FILTER (flow <> table_flow) AS cross_flow_amount
    FROM keyed_plan p
    JOIN keyed_mapping m ON p.nature_key IS NOT DISTINCT FROM m.nature_key
    WHERE usable AND month_num BETWEEN 1 AND 12
    GROUP BY ALL
)
SELECT snapshot_name, year_num, coalesce(COLUMNS('.*_amount'), 0) AS "\0"
FROM bridge LEFT JOIN loaded USING (snapshot_name, year_num)
