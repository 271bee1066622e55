SELECT id, name, country, event_type, event_date, source_platform,
       user_id, session_duration, device, referrer, amount, currency, items, payment_method,
       ingested_timestamp, file_name, file_row_number
FROM first_events
