-- Finds each group's factor by bisection.
-- uses: unit_variance
WITH RECURSIVE budgets AS (
    SELECT org_unit, group_name, planned_ytd AS budget,
           least(greatest(actual_ytd, 0), planned_ytd) AS committed
    FROM unit_variance
    WHERE month_num = 12 AND planned_ytd > 0
), bisection(group_name, factor, step) AS (
    SELECT DISTINCT group_name, 0::DOUBLE, 0.5::DOUBLE FROM budgets
    UNION ALL
    SELECT group_name,
           factor + if(
               sum(greatest(committed, budget * (factor + step))) <= 0.9 * sum(budget), step, 0
           ),
           step / 2
    FROM bisection JOIN budgets USING (group_name)
    WHERE step > 1e-16
    GROUP BY group_name, factor, step
)
SELECT org_unit, group_name, budget, committed, greatest(committed, budget * factor) AS new_budget,
       10 * sum(committed) OVER own <= 9 * sum(budget) OVER own AS target_met
FROM budgets JOIN (SELECT group_name, max(factor) AS factor FROM bisection GROUP BY ALL)
    USING (group_name)
WINDOW own AS (PARTITION BY group_name)
