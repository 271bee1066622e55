SELECT file_name AS file_path, dataset, sum(strlen(line_text) + 1)::BIGINT AS size_bytes, modified_at
FROM bucket_files JOIN landing_lines USING (file_id)
WHERE dataset IS NOT NULL
GROUP BY file_name, dataset, modified_at
