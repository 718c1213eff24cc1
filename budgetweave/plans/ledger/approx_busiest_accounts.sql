SELECT org_unit, level4, count(*) AS estimated_rows,
       CAST(sum(count(*)) OVER () AS BIGINT) AS total_rows
FROM ledger_entries
WHERE org_unit IS NOT NULL AND level4 IS NOT NULL
GROUP BY org_unit, level4
QUALIFY estimated_rows >= 0.0005 * total_rows
