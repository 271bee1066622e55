-- The records in which every value fits its declared type.
SELECT * FROM csv_records ANTI JOIN declared_misfits USING (file_name, file_row_number)
