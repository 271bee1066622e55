-- The staged events that can be placed with an account and in time.
SELECT * FROM staged_user_events WHERE id IS NOT NULL AND event_date IS NOT NULL
