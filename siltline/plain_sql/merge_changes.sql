-- For the first RAW row of each event key: how it differs from the staged row, if there is one.
SELECT w.id, w.event_type, w.event_date, s.file_name IS NOT NULL AS matched,
       s.country AS old_country, w.country AS new_country, s.amount AS old_amount, w.amount AS new_amount,
       concat_ws(',',
           CASE WHEN w.amount IS DISTINCT FROM s.amount THEN 'amount' END,
           CASE WHEN w.country IS DISTINCT FROM s.country THEN 'country' END,
           CASE WHEN w.currency IS DISTINCT FROM s.currency THEN 'currency' END,
           CASE WHEN w.device IS DISTINCT FROM s.device THEN 'device' END,
           CASE WHEN w.items IS DISTINCT FROM s.items THEN 'items' END,
           CASE WHEN w.name IS DISTINCT FROM s.name THEN 'name' END,
           CASE WHEN w.payment_method IS DISTINCT FROM s.payment_method THEN 'payment_method' END,
           CASE WHEN w.referrer IS DISTINCT FROM s.referrer THEN 'referrer' END,
           CASE WHEN w.session_duration IS DISTINCT FROM s.session_duration THEN 'session_duration' END,
           CASE WHEN w.user_id IS DISTINCT FROM s.user_id THEN 'user_id' END) AS differing,
       concat_ws(',',
           CASE WHEN w.amount IS NULL AND s.amount IS NOT NULL THEN 'amount' END,
           CASE WHEN w.country IS NULL AND s.country IS NOT NULL THEN 'country' END,
           CASE WHEN w.currency IS NULL AND s.currency IS NOT NULL THEN 'currency' END,
           CASE WHEN w.device IS NULL AND s.device IS NOT NULL THEN 'device' END,
           CASE WHEN w.items IS NULL AND s.items IS NOT NULL THEN 'items' END,
           CASE WHEN w.name IS NULL AND s.name IS NOT NULL THEN 'name' END,
           CASE WHEN w.payment_method IS NULL AND s.payment_method IS NOT NULL THEN 'payment_method' END,
           CASE WHEN w.referrer IS NULL AND s.referrer IS NOT NULL THEN 'referrer' END,
           CASE WHEN w.session_duration IS NULL AND s.session_duration IS NOT NULL THEN 'session_duration' END,
           CASE WHEN w.user_id IS NULL AND s.user_id IS NOT NULL THEN 'user_id' END) AS nulled_columns
FROM first_events w LEFT JOIN staged_user_events s
    ON (w.id, w.event_type, w.event_date) IS NOT DISTINCT FROM (s.id, s.event_type, s.event_date)
