-- uses: unit_variance
SELECT group_name,
       CAST(row_number() OVER (PARTITION BY group_name ORDER BY overrun DESC, org_unit) AS INTEGER)
           AS overrun_rank,
       org_unit, planned_ytd, actual_ytd, overrun,
       overrun / sum(overrun) OVER (PARTITION BY group_name) AS overrun_share
FROM (SELECT *, actual_ytd - planned_ytd AS overrun FROM unit_variance)
WHERE month_num = 9 AND overrun > 0
QUALIFY overrun_rank <= 10
