SELECT file_id, header[catalog_title] AS catalog_title, header[ratings_title] AS ratings_title,
    header[date_column] AS date_column, header[rating_column] AS rating_column,
    header[budget_column] AS budget_column, header[revenue_column] AS revenue_column,
    header[genres_column] AS genres_column
FROM csv_files LEFT JOIN csv_headers USING (file_id)
