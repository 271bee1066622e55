SELECT file_name, ingested_timestamp,
       lag(file_row_number, 1, 0) OVER (
           PARTITION BY file_name, ingested_timestamp ORDER BY file_row_number) + 1 AS gap_start,
       file_row_number - 1 AS gap_end,
       file_row_number - gap_start AS missing_rows
FROM raw_user_events
WHERE file_row_number >= 1
QUALIFY missing_rows > 0
