SELECT * EXCLUDE (event_metadata, ingested_timestamp)
FROM raw_user_events
QUALIFY row_number() OVER (
    PARTITION BY id, event_type, event_date ORDER BY ingested_timestamp, file_name, file_row_number) = 1
