-- The upper-cased header of every file that has one.
SELECT file_name, dataset, wave, modified_at, list_transform(fields, lambda f: upper(f)) AS header
FROM csv_lines
WHERE file_row_number = 0
