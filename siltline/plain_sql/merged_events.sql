-- STAGING after the first RAW rows have been upserted into it.
SELECT w.*, s.review_note
FROM first_events w LEFT JOIN staged_user_events s
    ON (w.id, w.event_type, w.event_date) IS NOT DISTINCT FROM (s.id, s.event_type, s.event_date)
UNION ALL BY NAME
SELECT s.*
FROM staged_user_events s ANTI JOIN first_events w
    ON (w.id, w.event_type, w.event_date) IS NOT DISTINCT FROM (s.id, s.event_type, s.event_date)
