WITH files AS (
    SELECT *, file_id IN (SELECT file_id FROM load_attempts WHERE status = 'loaded') AS loaded,
           file_id IN (SELECT file_id FROM load_attempts WHERE status = 'running') AS running
    FROM bucket_files
    WHERE dataset IS NOT NULL
), latest AS (
    SELECT dataset, file_name AS last_loaded_path, finished_at AS last_loaded_at
    FROM files JOIN load_attempts USING (file_id)
    WHERE status = 'loaded'
    QUALIFY row_number() OVER (PARTITION BY dataset ORDER BY finished_at DESC NULLS LAST, file_name DESC) = 1
)
SELECT dataset,
       CASE
           WHEN bool_and(loaded) THEN 'finished'
           WHEN bool_or(running AND NOT loaded) THEN 'running'
           ELSE 'waiting'
       END AS state,
       count(*) FILTER (loaded) AS loaded_files,
       count(*) FILTER (NOT loaded) AS pending_files,
       count(*) FILTER (running AND NOT loaded) AS running_files,
       min(modified_at) FILTER (NOT loaded) AS oldest_pending,
       last_loaded_path, last_loaded_at
FROM files LEFT JOIN latest USING (dataset)
GROUP BY dataset, last_loaded_path, last_loaded_at
