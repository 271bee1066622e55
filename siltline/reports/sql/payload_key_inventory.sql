SELECT entry_key, value_kind, count(*) AS row_count, count(DISTINCT file_name) AS files,
       min(ingested_timestamp) AS first_ingested, max(ingested_timestamp) AS last_ingested,
       entry_key IN ('user_id', 'session_duration', 'device', 'referrer',
                     'amount', 'currency', 'items', 'payment_method')
           AS configured
FROM payload_entries
WHERE entry_key IS NOT NULL
GROUP BY entry_key, value_kind
