SELECT id, name, country, event_type, event_date,
       ingested_timestamp, file_name, file_row_number, file_checksum, file_last_modified, source_platform,
       user_id, session_duration, device, referrer, amount, currency, items, payment_method
FROM first_events
