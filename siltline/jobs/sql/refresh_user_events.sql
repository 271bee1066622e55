SELECT id, name, country, event_type, event_date, source_platform, app_build,
       user_id, session_duration, device, referrer, amount, currency, items, payment_method,
       file_name, file_row_number, wave
FROM landed_event_payloads
WHERE entries > 0
QUALIFY row_number() OVER (PARTITION BY id, event_type, event_date ORDER BY wave, file_name, file_row_number) = 1
