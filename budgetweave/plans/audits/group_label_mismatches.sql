-- DuckDB's edit distance counts bytes, so each pair of labels is first respelt in ASCII.
-- uses: report_sources, reconcile
WITH labels AS (
    SELECT flow, group_name, bool_or(source = 'planned') AS in_plan,
           bool_or(source = 'forecast') AS in_forecast, bool_or(source = 'actual') AS in_actuals
    FROM report_sources
    WHERE group_name IS NOT NULL
    GROUP BY ALL
), compared AS (
    SELECT flow, o.group_name, a.group_name AS nearest_label,
           array_to_string(list_distinct(string_split(o.group_name || a.group_name, '')), '')
               AS used,
           array_to_string(list_transform(range(1, 128), lambda n: chr(n::INTEGER)), '') AS plain
    FROM labels o JOIN labels a USING (flow)
    WHERE NOT o.in_actuals AND a.in_actuals
), nearest AS (
    SELECT flow, group_name, nearest_label,
           levenshtein(translate(group_name, used, plain), translate(nearest_label, used, plain))
               ::INTEGER AS edit_distance
    FROM compared
    WHERE edit_distance <= 3
    QUALIFY row_number() OVER (
        PARTITION BY flow, group_name ORDER BY edit_distance, nearest_label
    ) = 1
)
SELECT flow, group_name, in_plan, in_forecast, nearest_label, edit_distance,
       coalesce(sum(final_value), 0) AS final_value
FROM labels
LEFT JOIN nearest USING (flow, group_name)
LEFT JOIN reconcile USING (flow, group_name)
WHERE NOT in_actuals
GROUP BY ALL
