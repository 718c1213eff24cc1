-- Lists every pair of a unit and an ancestor. UNION drops repeats, which ends the walk on a cycle.
-- uses: unit_months
WITH RECURSIVE links AS (
    SELECT u.org_unit, p.org_unit AS parent
    FROM org_units u LEFT JOIN org_units p ON u.parent_unit = p.org_unit
), ancestry(below, above) AS (
    SELECT org_unit, org_unit FROM links
    UNION
    SELECT below, parent FROM ancestry JOIN links ON above = org_unit WHERE parent IS NOT NULL
), places AS (
    SELECT below AS org_unit, max(above) FILTER (parent IS NULL) AS root_unit,
           CASE WHEN root_unit IS NOT NULL THEN CAST(count(*) - 1 AS INTEGER) END AS depth
    FROM ancestry JOIN links ON above = links.org_unit
    GROUP BY below
), subtrees AS (
    SELECT above AS org_unit, count(DISTINCT below) AS unit_count,
           coalesce(sum(planned), 0) AS planned, coalesce(sum(actual), 0) AS actual
    FROM ancestry LEFT JOIN unit_months ON below = unit_months.org_unit
    GROUP BY above
)
SELECT * FROM places JOIN subtrees USING (org_unit)
