SELECT file_name, file_row_number, generate_subscripts(fields, 1)::INT AS field_no, unnest(fields) AS field_value
FROM csv_records
WHERE dataset IS NOT NULL
