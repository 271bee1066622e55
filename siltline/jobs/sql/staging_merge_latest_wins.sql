WITH winners AS (
    SELECT * FROM event_payloads WHERE entries > 0
    QUALIFY row_number() OVER (
        PARTITION BY id, event_type, event_date ORDER BY ingested_timestamp DESC, file_name, file_row_number) = 1
)
SELECT id, name, country, event_type, event_date, ingested_timestamp, file_name, file_row_number,
       user_id, session_duration, device, referrer, amount, currency, items, payment_method,
       review_note, source_platform, action
FROM (
    SELECT w.*, s.review_note, CASE WHEN s.file_name IS NULL THEN 'inserted' ELSE 'updated' END AS action
    FROM winners w LEFT JOIN staged_user_events s
        ON (w.id, w.event_type, w.event_date) IS NOT DISTINCT FROM (s.id, s.event_type, s.event_date)
    UNION ALL BY NAME
    SELECT s.*, 'kept' AS action
    FROM staged_user_events s ANTI JOIN winners w
        ON (w.id, w.event_type, w.event_date) IS NOT DISTINCT FROM (s.id, s.event_type, s.event_date)
)
