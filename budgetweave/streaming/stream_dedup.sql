SELECT * EXCLUDE (loaded_at), min(loaded_at) AS loaded_at FROM ledger_entries GROUP BY ALL
