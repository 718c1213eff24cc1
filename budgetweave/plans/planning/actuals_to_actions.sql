-- uses: unit_months, plan_load
WITH shares AS (
    SELECT org_unit, group_name, month_num, action_name, weight, actual,
           (abs(actual) * 10000)::HUGEINT AS steps,
           (weight * 10000)::HUGEINT AS part,
           sum(part) OVER (PARTITION BY org_unit, group_name, month_num) AS whole
    FROM unit_months
    LEFT JOIN (
        SELECT org_unit, group_name, month_num, action_name, sum(amount) AS weight
        FROM plan_load
        WHERE flow = 'despesa' AND year_num = 2026 AND snapshot_name = 'PPA 2026 - 2026/Jan'
          AND action_name IS NOT NULL
        GROUP BY ALL
        HAVING weight > 0
    ) USING (org_unit, group_name, month_num)
    WHERE actual <> 0
), ranked AS (
    SELECT *, steps * part // whole AS cut, steps - sum(cut) OVER cell AS leftover,
           row_number() OVER (cell ORDER BY steps * part % whole DESC, action_name) AS place
    FROM shares
    WINDOW cell AS (PARTITION BY org_unit, group_name, month_num)
)
SELECT org_unit, group_name, month_num, action_name, coalesce(weight, 0) AS weight,
       coalesce(
           (sign(actual) * (cut + (place <= leftover)::INTEGER))::DECIMAL(33, 0) * 0.0001, actual
       ) AS allocated
FROM ranked
