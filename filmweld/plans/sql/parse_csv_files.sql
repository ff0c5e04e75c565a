SELECT file_id, record_no, len(fields)::INTEGER AS field_count, list_resize(fields, len(header)) AS field_values
FROM csv_records
