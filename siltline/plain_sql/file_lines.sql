-- Every line of every listed file, without byte-order mark and carriage return.
SELECT file_name, dataset, wave, modified_at, line_no,
       regexp_replace(
           CASE WHEN line_no = min(line_no) OVER (PARTITION BY file_id) AND starts_with(line_text, chr(65279))
                THEN substr(line_text, 2) ELSE line_text END,
           '\r$', '') AS text
FROM landing_lines JOIN bucket_files USING (file_id)
