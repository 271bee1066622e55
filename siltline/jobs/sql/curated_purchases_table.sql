SELECT *, ingested_timestamp < TIMESTAMP '2026-04-01' AS in_earlier_snapshot
FROM staged_user_events
WHERE event_type = 'purchase'
