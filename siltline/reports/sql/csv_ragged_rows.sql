SELECT file_name, file_row_number, len(header)::INT AS header_fields, len(fields)::INT AS record_fields,
       coalesce(array_to_string(header[len(fields) + 1:], ','), '') AS padded_columns,
       list_count(fields[len(header) + 1:])::INT AS dropped_values
FROM csv_records
WHERE dataset IS NOT NULL AND len(fields) != len(header)
