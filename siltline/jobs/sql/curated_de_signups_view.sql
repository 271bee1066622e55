SELECT *
FROM staged_user_events
WHERE country = 'DE' AND event_type = 'signup'
