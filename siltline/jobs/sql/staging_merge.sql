SELECT id, name, country, event_type, event_date,
       ingested_timestamp, file_name, file_row_number, file_checksum, file_last_modified,
       user_id, session_duration, device, referrer, amount, currency, items, payment_method,
       review_note, source_platform
FROM merged_events
