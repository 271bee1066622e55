WITH winners AS (
    SELECT *
    FROM (
        SELECT * FROM event_payloads
        UNION ALL BY NAME
        SELECT * FROM landed_event_payloads WHERE file_name NOT IN (SELECT file_name FROM raw_user_events)
    )
    WHERE entries > 0
    QUALIFY row_number() OVER (
        PARTITION BY id, event_type, event_date ORDER BY ingested_timestamp NULLS LAST, file_name, file_row_number) = 1
)
SELECT id, name, country, event_type, event_date, source_platform,
       user_id, session_duration, device, referrer, amount, currency, items, payment_method,
       file_name, file_row_number, review_note
FROM (
    SELECT w.*, s.review_note
    FROM winners w LEFT JOIN staged_user_events s
        ON (w.id, w.event_type, w.event_date) IS NOT DISTINCT FROM (s.id, s.event_type, s.event_date)
    UNION ALL BY NAME
    SELECT s.*
    FROM staged_user_events s ANTI JOIN winners w
        ON (w.id, w.event_type, w.event_date) IS NOT DISTINCT FROM (s.id, s.event_type, s.event_date)
)
WHERE event_type = 'purchase'
