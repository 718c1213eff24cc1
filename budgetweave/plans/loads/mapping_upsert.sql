-- uses: mapping_files_load, keyed_mapping
WITH proposals AS (
    SELECT regexp_replace(upper(nature), '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS nature_key,
           regexp_replace(upper(group_name), '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS group_name,
           lower(flow) AS flow, file_id
    FROM mapping_files_load
    WHERE nature IS NOT NULL AND group_name IS NOT NULL AND lower(flow) IN ('receita', 'despesa')
    QUALIFY row_number() OVER (
        PARTITION BY nature_key ORDER BY saved_at DESC, file_id DESC, line_no DESC
    ) = 1
)
SELECT nature_key AS nature, group_name, flow,
       CASE WHEN nature_key IN (SELECT nature_key FROM keyed_mapping)
            THEN 'updated' ELSE 'inserted'
       END AS status,
       file_id
FROM proposals
UNION ALL
SELECT nature_key, group_name, flow, 'kept', NULL
FROM keyed_mapping ANTI JOIN proposals USING (nature_key)
