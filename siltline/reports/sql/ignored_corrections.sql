WITH last_events AS (
    SELECT * FROM event_payloads WHERE entries > 0
    QUALIFY row_number() OVER (
        PARTITION BY id, event_type, event_date
        ORDER BY ingested_timestamp DESC, file_name DESC, file_row_number DESC) = 1
)
SELECT f.id, f.event_type, f.event_date,
       concat_ws(',',
           CASE WHEN f.amount IS DISTINCT FROM l.amount THEN 'amount' END,
           CASE WHEN f.country IS DISTINCT FROM l.country THEN 'country' END,
           CASE WHEN f.currency IS DISTINCT FROM l.currency THEN 'currency' END,
           CASE WHEN f.device IS DISTINCT FROM l.device THEN 'device' END,
           CASE WHEN f.items IS DISTINCT FROM l.items THEN 'items' END,
           CASE WHEN f.name IS DISTINCT FROM l.name THEN 'name' END,
           CASE WHEN f.payment_method IS DISTINCT FROM l.payment_method THEN 'payment_method' END,
           CASE WHEN f.referrer IS DISTINCT FROM l.referrer THEN 'referrer' END,
           CASE WHEN f.session_duration IS DISTINCT FROM l.session_duration THEN 'session_duration' END,
           CASE WHEN f.user_id IS DISTINCT FROM l.user_id THEN 'user_id' END) AS changed_columns,
       f.file_name AS kept_file, f.amount AS kept_amount, l.file_name AS latest_file, l.amount AS latest_amount
FROM first_events f JOIN last_events l
    ON (f.id, f.event_type, f.event_date) IS NOT DISTINCT FROM (l.id, l.event_type, l.event_date)
WHERE changed_columns != ''
