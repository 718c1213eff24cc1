-- Every mapping row, as written and normalised.
SELECT regexp_replace(upper(nullif(m.nature, '')), '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS nature_key,
       nullif(m.group_name, '') AS written_group,
       nullif(m.flow, '') AS written_flow,
       regexp_replace(upper(written_group), '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS group_name,
       lower(written_flow) AS flow,
       written_group IS NOT NULL AND (lower(written_flow) IN ('receita', 'despesa')) IS TRUE
           AS usable
FROM nature_map m
