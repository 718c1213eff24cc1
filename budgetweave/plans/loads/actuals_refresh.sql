-- uses: labelled_ledger
SELECT flow, group_name, year_num, month_num, sum(amount) AS amount, count(*) AS entry_count
FROM (
    SELECT *
    FROM labelled_ledger
    QUALIFY row_number() OVER (
        PARTITION BY entry_id
        ORDER BY loaded_at DESC, amount DESC NULLS LAST, posting_date DESC NULLS LAST,
                 level1 DESC NULLS LAST, level3 DESC NULLS LAST, level4 DESC NULLS LAST
    ) = 1
)
WHERE flow IS NOT NULL AND posting_date IS NOT NULL AND amount IS NOT NULL
GROUP BY ALL
