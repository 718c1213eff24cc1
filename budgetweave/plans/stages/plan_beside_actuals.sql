-- Keys are packed in a struct, in which null fields compare as equal.
-- uses: report_sources
WITH keyed AS (
    SELECT struct_pack(flow, group_name, month_num) AS key, source, amount FROM report_sources
)
SELECT key.*, planned, actual
FROM (
    SELECT *
    FROM (SELECT key, amount AS planned FROM keyed WHERE source = 'planned')
    FULL JOIN (SELECT key, amount AS actual FROM keyed WHERE source = 'actual') USING (key)
)
