-- Rescales every cell in every pass.
-- uses: unit_months, ledger_load
WITH RECURSIVE cells AS (
    SELECT org_unit, group_name, month_num, planned FROM unit_months WHERE planned > 0
), weights AS (
    SELECT group_name, month_num, planned, if(past > 0, past, planned) AS weight
    FROM (SELECT group_name, month_num, sum(planned) AS planned FROM cells GROUP BY ALL)
    LEFT JOIN (
        SELECT group_name, month_num, sum(amount) AS past
        FROM ledger_load
        WHERE flow = 'despesa' AND year_num = 2025
        GROUP BY ALL
    ) USING (group_name, month_num)
), targets AS (
    SELECT group_name, month_num, weight / sum(weight) OVER own * sum(planned) OVER own AS target
    FROM weights
    WINDOW own AS (PARTITION BY group_name)
), fitting AS (
    SELECT *, planned::DOUBLE AS rephased, 0 AS passes
    FROM cells JOIN targets USING (group_name, month_num)
    UNION ALL
    SELECT org_unit, group_name, month_num, planned, target,
           shifted * sum(planned) OVER unit / sum(shifted) OVER unit, passes + 1
    FROM (
        SELECT *,
               rephased * target / sum(rephased) OVER (PARTITION BY group_name, month_num)
                   AS shifted
        FROM fitting
        WHERE passes < 20
    )
    WINDOW unit AS (PARTITION BY org_unit, group_name)
)
SELECT org_unit, group_name, month_num, planned, rephased FROM fitting WHERE passes = 20
