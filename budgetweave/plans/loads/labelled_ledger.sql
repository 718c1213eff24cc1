-- Every ledger row with its period, its flow (null if it has none) and its report group.
SELECT *,
       CAST(year(posting_date) AS INTEGER) AS year_num,
       CAST(month(posting_date) AS INTEGER) AS month_num,
       CASE WHEN level1 IN ('RECEITAS', 'RECEITAS EXCLUSIVAS DO ORÇAMENTO') THEN 'receita'
            WHEN level1 IN ('DESPESAS', 'DESPESAS EXCLUSIVAS DO ORÇAMENTO') THEN 'despesa'
       END AS flow,
       CASE WHEN flow = 'receita' AND upper(level4) = 'CONTRIBUIÇÃO SOCIAL DO NACIONAL(CSN)'
            THEN 'CONTRIBUIÇÃO SOCIAL DO NACIONAL (CSN)'
            ELSE upper(level3)
       END AS untrimmed_group,
       regexp_replace(untrimmed_group, '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS group_name
FROM ledger_entries
