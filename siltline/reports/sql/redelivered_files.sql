SELECT file_checksum, ingested_timestamp, file_name,
       first(file_name) OVER content AS original_file,
       first(ingested_timestamp) OVER content AS original_ingested,
       file_name = original_file AS same_name,
       count(DISTINCT file_row_number) AS row_count
FROM raw_user_events
GROUP BY file_checksum, ingested_timestamp, file_name
WINDOW content AS (PARTITION BY file_checksum ORDER BY ingested_timestamp, file_name)
QUALIFY row_number() OVER content > 1
