-- uses: month_cells, closed_months
SELECT COLUMNS(lambda name: NOT regexp_matches(name, '^(out|nov|dez)_')),
       COLUMNS('^(out|nov|dez)_.*') * 0 AS "\0"
FROM month_cells SEMI JOIN closed_months USING (flow, group_name)
