SELECT * FROM column_types
