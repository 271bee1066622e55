WITH files AS (
    SELECT dataset, dense_rank() OVER (ORDER BY wave)::INT AS load_number,
           (SELECT count(*) FROM csv_records r WHERE r.file_name = f.file_name) AS parsed,
           (SELECT count(*) FROM accepted_records r WHERE r.file_name = f.file_name) AS loaded
    FROM bucket_files f
    WHERE dataset = 'checkouts'
)
SELECT dataset, load_number, count(*) AS files, count(*) FILTER (loaded < parsed) AS files_with_rejects,
       sum(parsed)::BIGINT AS rows_parsed, sum(loaded)::BIGINT AS rows_loaded, sum(parsed - loaded)::BIGINT
           AS rows_rejected
FROM files
GROUP BY dataset, load_number
