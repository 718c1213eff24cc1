-- Within a run of consecutive snapshots with one amount, position minus row number is constant.
-- uses: snapshot_dates
WITH snapshots AS (
    SELECT year_num, list(snapshot_name ORDER BY taken, snapshot_name) AS names
    FROM (SELECT DISTINCT year_num, snapshot_name FROM plan_expense)
    JOIN snapshot_dates USING (snapshot_name)
    GROUP BY year_num
), amounts AS (
    SELECT year_num, org_unit, action_name, nature_code, names,
           list_position(names, snapshot_name) AS place, coalesce(sum(amount), 0) AS amount
    FROM plan_expense JOIN snapshots USING (year_num)
    WHERE place IS NOT NULL
    GROUP BY ALL
), runs AS (
    SELECT *, place - row_number() OVER (
               PARTITION BY year_num, org_unit, action_name, nature_code, amount ORDER BY place
           ) AS run
    FROM amounts
)
SELECT year_num, org_unit, action_name, nature_code,
       CAST(row_number() OVER (
           PARTITION BY year_num, org_unit, action_name, nature_code ORDER BY min(place)
       ) AS INTEGER) AS version_no,
       names[min(place)] AS valid_from, names[max(place) + 1] AS valid_to, amount
FROM runs
GROUP BY year_num, org_unit, action_name, nature_code, amount, run, names
