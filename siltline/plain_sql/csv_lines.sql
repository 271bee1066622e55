-- The fields of every line that is not blank. The header is row 0.
SELECT file_name, dataset, wave, modified_at,
       row_number() OVER (PARTITION BY file_name ORDER BY line_no) - 1 AS file_row_number,
       list_transform(
           list_transform(
               regexp_extract_all(',' || text, '(?s), *("(?:[^"\\]|\\.?)*|[^,]*)[^,]*', 1),
               lambda f: CASE WHEN f[1] = '"'
                   THEN regexp_replace(f[2:], '\\(["\\])', '\1', 'g') ELSE rtrim(f, ' ') END),
           lambda f: CASE WHEN f NOT IN ('', 'NULL', 'null') THEN f END) AS fields
FROM file_lines
WHERE trim(text, ' ') != ''
