SELECT folder_id, coalesce(csv_files, 0) AS csv_files, catalog_path, ratings_path,
    CASE WHEN catalog_path IS NULL THEN 'missing' WHEN catalog_path = ratings_path THEN 'same_file' ELSE 'ok' END
        AS status
FROM (SELECT DISTINCT folder_id FROM input_files) LEFT JOIN sources USING (folder_id)
