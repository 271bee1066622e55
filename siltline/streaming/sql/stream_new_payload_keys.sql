SELECT entry_key, ingested_timestamp, file_name, file_row_number, count(*) OVER (PARTITION BY entry_key) AS row_count
FROM payload_entries
WHERE entry_key NOT IN
    ('user_id', 'session_duration', 'device', 'referrer', 'amount', 'currency', 'items', 'payment_method')
QUALIFY row_number() OVER (PARTITION BY entry_key ORDER BY ingested_timestamp, file_name, file_row_number) = 1
