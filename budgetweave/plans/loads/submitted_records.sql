-- The well-formed lines of every submitted file, each with its fields and its file's header.
WITH numbered AS (
    SELECT * EXCLUDE (lines), unnest(lines) AS line,
           CAST(generate_subscripts(lines, 1) AS INTEGER) AS line_no
    FROM (
        SELECT * EXCLUDE (file_text),
               string_split_regex(regexp_replace(file_text, '^\x{FEFF}', ''), '\r?\n') AS lines
        FROM csv_files
    )
), cut AS (
    SELECT *,
           regexp_extract_all(line || ',', '("([^"]|"")*"|[^",]*),', 1) AS pieces,
           CASE WHEN array_to_string(pieces, ',') = line THEN list_transform(
               pieces,
               lambda piece: nullif(
                   CASE WHEN piece LIKE '"%' THEN replace(piece[2:-2], '""', '"') ELSE piece END, ''
               )
           ) END AS fields
    FROM numbered
    WHERE NOT regexp_full_match(line, '[\s\pZ]*')
)
SELECT file_id, line_no, org_unit, file_kind, saved_at, fields, first(fields) OVER file AS header
FROM cut
WINDOW file AS (PARTITION BY file_id ORDER BY line_no)
QUALIFY row_number() OVER file > 1 AND len(fields) <= len(header)
