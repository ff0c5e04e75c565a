SELECT file_id, f.folder_id, strlen(file_text) AS size_bytes,
    CASE
        WHEN readable IS NULL THEN 'ignored'
        WHEN NOT readable THEN 'unreadable'
        WHEN found IS NULL THEN 'empty'
        ELSE 'landed'
    END AS status,
    coalesce(found, 0) AS records, coalesce(ragged, 0) AS ragged_records
FROM input_files f
LEFT JOIN csv_files USING (file_id)
LEFT JOIN (
    SELECT file_id, count(*) AS found, count(*) FILTER (len(fields) <> len(header)) AS ragged
    FROM csv_records GROUP BY file_id
) USING (file_id)
