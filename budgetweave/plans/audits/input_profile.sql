WITH cells AS (
    SELECT 'ledger_entries' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM ledger_entries)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
    UNION ALL
    SELECT 'plan_expense', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM plan_expense)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
    UNION ALL
    SELECT 'plan_revenue', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM plan_revenue)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
), listed AS (
    SELECT 'ledger_entries' AS table_name, column_name, column_type FROM (DESCRIBE ledger_entries)
    UNION ALL
    SELECT 'plan_expense', column_name, column_type FROM (DESCRIBE plan_expense)
    UNION ALL
    SELECT 'plan_revenue', column_name, column_type FROM (DESCRIBE plan_revenue)
)
SELECT listed.table_name, listed.column_name, count(cells.column_name) AS row_count,
       row_count - count(cell) AS null_count, count(DISTINCT cell) AS distinct_count,
       CASE WHEN column_type = 'VARCHAR'
            THEN count(DISTINCT regexp_replace(upper(cell), '^[\s\pZ]+|[\s\pZ]+$', '', 'g'))
       END AS normalised_count
FROM listed LEFT JOIN cells USING (table_name, column_name)
GROUP BY listed.table_name, listed.column_name, column_type
