WITH counts AS (
    SELECT file_name, dataset,
           (SELECT count(*) FROM csv_records r WHERE r.file_name = f.file_name) AS rows_parsed,
           (SELECT count(*) FROM accepted_records r WHERE r.file_name = f.file_name) AS rows_loaded,
           (SELECT count(DISTINCT file_row_number) FROM declared_misfits r WHERE r.file_name = f.file_name)
               AS rows_rejected,
           (SELECT min(file_row_number) FROM declared_misfits r WHERE r.file_name = f.file_name) AS first_error_row
    FROM bucket_files f
    WHERE dataset IS NOT NULL
)
SELECT *, CASE
    WHEN rows_parsed = 0 THEN 'empty'
    WHEN rows_rejected = 0 THEN 'loaded'
    WHEN rows_loaded = 0 THEN 'failed'
    ELSE 'partially_loaded'
END AS status
FROM counts
