-- uses: submitted_records
SELECT file_id, line_no, saved_at, fields[1] AS nature, fields[2] AS group_name, fields[3] AS flow
FROM submitted_records
WHERE file_kind = 'de_para' AND len(header) = 3
