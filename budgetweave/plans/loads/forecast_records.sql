-- The good records of the submitted forecast files, with their month name as written.
-- uses: submitted_records
SELECT file_id, line_no, org_unit, saved_at, file_kind AS flow,
       regexp_replace(upper(fields[group_at]), '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS group_name,
       CASE WHEN number_at IS NULL THEN list_position(
                string_split('jan fev mar abr mai jun jul ago set out nov dez', ' '),
                lower(fields[name_at])
            )
            WHEN regexp_full_match(fields[number_at], '\d\d?')
                THEN CAST(fields[number_at] AS INTEGER)
       END AS month_num,
       TRY_CAST(fields[amount_at] AS DECIMAL(19, 4)) AS amount,
       fields[name_at] AS month_name
FROM (
    SELECT *,
           list_position(header, 'Grupo') AS group_at,
           list_position(header, 'Mes') AS name_at,
           list_position(header, 'MesNum') AS number_at,
           list_position(header, 'Valor') AS amount_at
    FROM submitted_records
)
WHERE file_kind IN ('receita', 'despesa')
  AND group_at + amount_at + coalesce(name_at, number_at) IS NOT NULL
  AND regexp_full_match(fields[amount_at], '-?\d{1,15}(\.\d{1,4})?') IS NOT FALSE
