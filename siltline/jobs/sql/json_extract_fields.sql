SELECT ingested_timestamp, file_name, file_row_number,
       user_id, session_duration, device, referrer, amount, currency, items, payment_method
FROM event_payloads
