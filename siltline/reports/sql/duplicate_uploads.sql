SELECT file_name, dataset, modified_at,
       first(file_name) OVER (PARTITION BY dataset, content ORDER BY modified_at, file_name) AS original_file,
       len(content) - 1 AS records
FROM (
    SELECT file_name, dataset, modified_at, list(text ORDER BY line_no) AS content
    FROM file_lines
    WHERE dataset IS NOT NULL AND trim(text, ' ') != ''
    GROUP BY file_name, dataset, modified_at
)
WHERE len(content) > 1
QUALIFY file_name != original_file
