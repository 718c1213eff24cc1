SELECT *
FROM ledger_entries
QUALIFY row_number() OVER (
    PARTITION BY entry_id
    ORDER BY loaded_at DESC, amount DESC NULLS LAST, posting_date DESC NULLS LAST,
             level1 DESC NULLS LAST, level3 DESC NULLS LAST, level4 DESC NULLS LAST,
             org_unit DESC NULLS LAST, memo DESC NULLS LAST
) = 1
