SELECT *
FROM raw_user_events
WINDOW same_key AS (PARTITION BY id, event_type, event_date ORDER BY ingested_timestamp, file_name, file_row_number)
QUALIFY coalesce(ingested_timestamp > lag(ingested_timestamp) OVER same_key + INTERVAL 7 DAYS, true)
