-- Every record, with the header of its file.
SELECT l.*, h.header
FROM csv_lines l JOIN csv_headers h USING (file_name)
WHERE file_row_number > 0
