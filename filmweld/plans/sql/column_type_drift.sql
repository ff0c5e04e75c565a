SELECT *, columns / sum(columns) OVER (PARTITION BY column_name) AS share
FROM (
    SELECT lower(column_name) AS column_name, inferred_type, count(*) AS columns, min(file_id) AS first_file_id
    FROM column_types WHERE column_name IS NOT NULL AND filled_values > 0 GROUP BY ALL
)
