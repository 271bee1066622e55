SELECT file_name, file_row_number, dataset,
       string_agg(column_name, ',' ORDER BY column_name) AS bad_columns,
       arg_min(value, column_name) AS bad_value
FROM declared_misfits
GROUP BY file_name, file_row_number, dataset
