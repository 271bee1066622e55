WITH contents AS (
    SELECT file_name, string_agg(text, chr(10) ORDER BY line_no) AS content,
           '(?: *"(?:[^"\\]|\\.?)*)?[^,\n]*' AS field
    FROM file_lines
    WHERE regexp_full_match(file_name, '(?s)support/feedback/.*[.]csv')
    GROUP BY file_name
), texts AS (
    SELECT file_name, unnest(records) AS text, generate_subscripts(records, 1) AS place
    FROM (
        SELECT file_name, regexp_extract_all(chr(10) || content, '(?s)\n(' || field || '(?:,' || field || ')*)', 1)
            AS records
        FROM contents
    )
), records AS (
    SELECT file_name, row_number() OVER (PARTITION BY file_name ORDER BY place) - 1 AS file_row_number,
       list_transform(
           list_transform(
               regexp_extract_all(',' || text, '(?s), *("(?:[^"\\]|\\.?)*|[^,]*)[^,]*', 1),
               lambda f: CASE WHEN f[1] = '"'
                   THEN regexp_replace(f[2:], '\\(["\\])', '\1', 'g') ELSE rtrim(f, ' ') END),
           lambda f: CASE WHEN f NOT IN ('', 'NULL', 'null') THEN f END) AS fields
    FROM texts
    WHERE trim(text, ' ') != ''
)
SELECT file_name, file_row_number,
       fields[list_position(header, 'FEEDBACK_ID')] AS feedback_id,
       fields[list_position(header, 'ID')] AS id,
       fields[list_position(header, 'MESSAGE')] AS message
FROM records JOIN (
    SELECT file_name, list_transform(fields, lambda f: upper(f)) AS header FROM records WHERE file_row_number = 0
) USING (file_name)
WHERE file_row_number > 0
